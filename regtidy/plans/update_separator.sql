-- '->' preceded by enough dashes that no cell of parent or remote contains it.
WITH cells AS (
    SELECT unnest([
        CAST(id_paciente AS VARCHAR),
        CAST(ordem AS VARCHAR),
        CAST(sexo AS VARCHAR),
        CAST(bairro AS VARCHAR),
        CAST(raca_cor AS VARCHAR),
        CAST(escolaridade AS VARCHAR),
        CAST(religiao AS VARCHAR),
        CAST(renda_familiar AS VARCHAR),
        CAST(data_nascimento AS VARCHAR),
        CAST(altura AS VARCHAR),
        CAST(peso AS VARCHAR),
        CAST(pressao_sistolica AS VARCHAR),
        CAST(n_atendimentos_hospital AS VARCHAR),
        CAST(observacao AS VARCHAR),
        CAST(updated_at AS VARCHAR)
    ]) AS v FROM cadastro_pai
    UNION ALL
    SELECT unnest([
        CAST(id_paciente AS VARCHAR),
        CAST(ordem AS VARCHAR),
        CAST(sexo AS VARCHAR),
        CAST(bairro AS VARCHAR),
        CAST(raca_cor AS VARCHAR),
        CAST(nivel_escolaridade AS VARCHAR),
        CAST(religiao AS VARCHAR),
        CAST(renda_familiar AS VARCHAR),
        CAST(data_nascimento AS VARCHAR),
        CAST(altura AS VARCHAR),
        CAST(peso AS VARCHAR),
        CAST(pressao_sistolica AS VARCHAR),
        CAST(n_atendimentos_hospital AS VARCHAR),
        CAST(observacao AS VARCHAR),
        CAST(updated_at AS VARCHAR),
        CAST(equipe AS VARCHAR)
    ]) FROM cadastro_remoto
),
runs AS (SELECT unnest(regexp_extract_all(v, '(-+)>', 1)) AS r FROM cells WHERE v IS NOT NULL)
SELECT repeat('-', CAST(coalesce((SELECT max(length(r)) FROM runs), 0) + 1 AS INTEGER)) || '>' AS separador
