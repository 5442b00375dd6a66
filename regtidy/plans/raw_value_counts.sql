-- Rows holding each value of each raw registration column, values as text, null its own value.
WITH cells AS (
    SELECT unnest([
        {'coluna': 'id_paciente', 'valor': CAST(id_paciente AS VARCHAR)},
        {'coluna': 'sexo', 'valor': CAST(sexo AS VARCHAR)},
        {'coluna': 'obito', 'valor': CAST(obito AS VARCHAR)},
        {'coluna': 'bairro', 'valor': CAST(bairro AS VARCHAR)},
        {'coluna': 'raca_cor', 'valor': CAST(raca_cor AS VARCHAR)},
        {'coluna': 'ocupacao', 'valor': CAST(ocupacao AS VARCHAR)},
        {'coluna': 'religiao', 'valor': CAST(religiao AS VARCHAR)},
        {'coluna': 'luz_eletrica', 'valor': CAST(luz_eletrica AS VARCHAR)},
        {'coluna': 'data_cadastro', 'valor': CAST(data_cadastro AS VARCHAR)},
        {'coluna': 'escolaridade', 'valor': CAST(escolaridade AS VARCHAR)},
        {'coluna': 'nacionalidade', 'valor': CAST(nacionalidade AS VARCHAR)},
        {'coluna': 'renda_familiar', 'valor': CAST(renda_familiar AS VARCHAR)},
        {'coluna': 'data_nascimento', 'valor': CAST(data_nascimento AS VARCHAR)},
        {'coluna': 'em_situacao_de_rua', 'valor': CAST(em_situacao_de_rua AS VARCHAR)},
        {'coluna': 'frequenta_escola', 'valor': CAST(frequenta_escola AS VARCHAR)},
        {'coluna': 'meios_transporte', 'valor': CAST(meios_transporte AS VARCHAR)},
        {'coluna': 'doencas_condicoes', 'valor': CAST(doencas_condicoes AS VARCHAR)},
        {'coluna': 'identidade_genero', 'valor': CAST(identidade_genero AS VARCHAR)},
        {'coluna': 'meios_comunicacao', 'valor': CAST(meios_comunicacao AS VARCHAR)},
        {'coluna': 'orientacao_sexual', 'valor': CAST(orientacao_sexual AS VARCHAR)},
        {'coluna': 'possui_plano_saude', 'valor': CAST(possui_plano_saude AS VARCHAR)},
        {'coluna': 'em_caso_doenca_procura', 'valor': CAST(em_caso_doenca_procura AS VARCHAR)},
        {'coluna': 'situacao_profissional', 'valor': CAST(situacao_profissional AS VARCHAR)},
        {'coluna': 'vulnerabilidade_social', 'valor': CAST(vulnerabilidade_social AS VARCHAR)},
        {'coluna': 'data_atualizacao_cadastro', 'valor': CAST(data_atualizacao_cadastro AS VARCHAR)},
        {'coluna': 'familia_beneficiaria_auxilio_brasil', 'valor': CAST(familia_beneficiaria_auxilio_brasil AS VARCHAR)},
        {'coluna': 'crianca_matriculada_creche_pre_escola', 'valor': CAST(crianca_matriculada_creche_pre_escola AS VARCHAR)},
        {'coluna': 'altura', 'valor': CAST(altura AS VARCHAR)},
        {'coluna': 'peso', 'valor': CAST(peso AS VARCHAR)},
        {'coluna': 'pressao_sistolica', 'valor': CAST(pressao_sistolica AS VARCHAR)},
        {'coluna': 'pressao_diastolica', 'valor': CAST(pressao_diastolica AS VARCHAR)},
        {'coluna': 'n_atendimentos_atencao_primaria', 'valor': CAST(n_atendimentos_atencao_primaria AS VARCHAR)},
        {'coluna': 'n_atendimentos_hospital', 'valor': CAST(n_atendimentos_hospital AS VARCHAR)},
        {'coluna': 'updated_at', 'valor': CAST(updated_at AS VARCHAR)},
        {'coluna': 'tipo', 'valor': CAST(tipo AS VARCHAR)}
    ], recursive := true)
    FROM ficha_raw
)
SELECT coluna, valor, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY coluna, valor
