-- Rows holding each cleaned category value (flags as '1'/'0'), null and '' their own values.
WITH esc AS (
    SELECT coluna, list({'s': sequencia, 'c': caractere} ORDER BY sequencia) AS m
    FROM mapa_escapes GROUP BY coluna
),
voc AS (
    SELECT coluna, list(valor) AS vals FROM dominio_valores GROUP BY coluna
),
rules AS (
    SELECT
        (SELECT m FROM esc WHERE coluna = 'meios_transporte') AS esc_transporte,
        (SELECT m FROM esc WHERE coluna = 'doencas_condicoes') AS esc_doencas,
        (SELECT m FROM esc WHERE coluna = 'meios_comunicacao') AS esc_comunicacao,
        (SELECT m FROM esc WHERE coluna = 'em_caso_doenca_procura') AS esc_procura,
        (SELECT vals FROM voc WHERE coluna = 'meios_comunicacao') AS voc_comunicacao,
        (SELECT vals FROM voc WHERE coluna = 'em_caso_doenca_procura') AS voc_procura
),
repaired AS (
    SELECT f.*, rules.voc_comunicacao, rules.voc_procura,
        replace(replace(replace(list_reduce(
            [{'s': f.meios_transporte, 'c': NULL::VARCHAR}] || rules.esc_transporte,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '') AS r_transporte,
        replace(replace(replace(list_reduce(
            [{'s': f.doencas_condicoes, 'c': NULL::VARCHAR}] || rules.esc_doencas,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '') AS r_doencas,
        replace(replace(replace(list_reduce(
            [{'s': f.meios_comunicacao, 'c': NULL::VARCHAR}] || rules.esc_comunicacao,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '') AS r_comunicacao,
        replace(replace(replace(list_reduce(
            [{'s': f.em_caso_doenca_procura, 'c': NULL::VARCHAR}] || rules.esc_procura,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '') AS r_procura
    FROM ficha_raw f CROSS JOIN rules
),
cleaned AS (
SELECT
    id_paciente,
    CASE WHEN sexo = 'male' THEN 'Masculino' WHEN sexo = 'female' THEN 'Feminino' ELSE sexo END AS sexo,
    CAST(CASE WHEN obito IN ('True', '1') THEN 1 WHEN obito IN ('False', '0') THEN 0 END AS INTEGER) AS obito,
    bairro, raca_cor, ocupacao,
    coalesce((SELECT d.rotulo FROM dominio_valores d WHERE d.coluna = 'religiao' AND d.valor = r.religiao), '') AS religiao,
    CAST(CASE WHEN luz_eletrica IN ('True', '1') THEN 1 WHEN luz_eletrica IN ('False', '0') THEN 0 END AS INTEGER) AS luz_eletrica,
    data_cadastro, escolaridade, nacionalidade,
    coalesce((SELECT d.rotulo FROM dominio_valores d WHERE d.coluna = 'renda_familiar' AND d.valor = r.renda_familiar), '') AS renda_familiar,
    data_nascimento,
    CAST(CASE WHEN em_situacao_de_rua IN ('True', '1') THEN 1 WHEN em_situacao_de_rua IN ('False', '0') THEN 0 END AS INTEGER) AS em_situacao_de_rua,
    frequenta_escola,
    r_transporte AS meios_transporte,
    r_doencas AS doencas_condicoes,
    coalesce((SELECT d.rotulo FROM dominio_valores d WHERE d.coluna = 'identidade_genero' AND d.valor = r.identidade_genero), '') AS identidade_genero,
    coalesce(array_to_string(list_filter(string_split(r_comunicacao, ','),
        lambda x: list_contains(voc_comunicacao, trim(x))), ', '), '') AS meios_comunicacao,
    orientacao_sexual,
    CAST(CASE WHEN possui_plano_saude IN ('True', '1') THEN 1 WHEN possui_plano_saude IN ('False', '0') THEN 0 END AS INTEGER) AS possui_plano_saude,
    coalesce(array_to_string(list_filter(string_split(r_procura, ','),
        lambda x: list_contains(voc_procura, trim(x))), ', '), '') AS em_caso_doenca_procura,
    coalesce((SELECT d.rotulo FROM dominio_valores d WHERE d.coluna = 'situacao_profissional' AND d.valor = r.situacao_profissional), '') AS situacao_profissional,
    CAST(CASE WHEN vulnerabilidade_social IN ('True', '1') THEN 1 WHEN vulnerabilidade_social IN ('False', '0') THEN 0 END AS INTEGER) AS vulnerabilidade_social,
    data_atualizacao_cadastro,
    CAST(CASE WHEN familia_beneficiaria_auxilio_brasil IN ('True', '1') THEN 1 WHEN familia_beneficiaria_auxilio_brasil IN ('False', '0') THEN 0 END AS INTEGER) AS familia_beneficiaria_auxilio_brasil,
    CAST(CASE WHEN crianca_matriculada_creche_pre_escola IN ('True', '1') THEN 1 WHEN crianca_matriculada_creche_pre_escola IN ('False', '0') THEN 0 END AS INTEGER) AS crianca_matriculada_creche_pre_escola,
    altura, peso, pressao_sistolica, pressao_diastolica,
    n_atendimentos_atencao_primaria, n_atendimentos_hospital, updated_at, tipo
FROM repaired r
),
cells AS (SELECT unnest([
        {'coluna': 'obito', 'valor': CAST(obito AS VARCHAR)},
        {'coluna': 'luz_eletrica', 'valor': CAST(luz_eletrica AS VARCHAR)},
        {'coluna': 'em_situacao_de_rua', 'valor': CAST(em_situacao_de_rua AS VARCHAR)},
        {'coluna': 'possui_plano_saude', 'valor': CAST(possui_plano_saude AS VARCHAR)},
        {'coluna': 'vulnerabilidade_social', 'valor': CAST(vulnerabilidade_social AS VARCHAR)},
        {'coluna': 'familia_beneficiaria_auxilio_brasil', 'valor': CAST(familia_beneficiaria_auxilio_brasil AS VARCHAR)},
        {'coluna': 'crianca_matriculada_creche_pre_escola', 'valor': CAST(crianca_matriculada_creche_pre_escola AS VARCHAR)},
        {'coluna': 'sexo', 'valor': CAST(sexo AS VARCHAR)},
        {'coluna': 'religiao', 'valor': CAST(religiao AS VARCHAR)},
        {'coluna': 'renda_familiar', 'valor': CAST(renda_familiar AS VARCHAR)},
        {'coluna': 'situacao_profissional', 'valor': CAST(situacao_profissional AS VARCHAR)},
        {'coluna': 'identidade_genero', 'valor': CAST(identidade_genero AS VARCHAR)}
    ], recursive := true) FROM cleaned)
SELECT coluna, valor, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY coluna, valor
