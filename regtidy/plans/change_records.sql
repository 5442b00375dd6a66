-- The parent -> remote diff as replayable records: condition id and new values as text.
WITH lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente),
lu AS (SELECT p.* FROM cadastro_pai p JOIN lc ON p.id_paciente IS NOT DISTINCT FROM lc.id_paciente WHERE lc.n = 1),
ru AS (SELECT r.* FROM cadastro_remoto r JOIN rc ON r.id_paciente IS NOT DISTINCT FROM rc.id_paciente WHERE rc.n = 1),
pairs AS (
    SELECT lu.id_paciente, lu.ordem AS l_ordem, ru.ordem AS r_ordem,
        list_filter([
            CASE WHEN lu.sexo IS DISTINCT FROM ru.sexo THEN 'sexo' END,
            CASE WHEN lu.bairro IS DISTINCT FROM ru.bairro THEN 'bairro' END,
            CASE WHEN lu.raca_cor IS DISTINCT FROM ru.raca_cor THEN 'raca_cor' END,
            CASE WHEN ru.nivel_escolaridade IS NOT NULL THEN 'nivel_escolaridade' END,
            CASE WHEN lu.religiao IS DISTINCT FROM ru.religiao THEN 'religiao' END,
            CASE WHEN lu.renda_familiar IS DISTINCT FROM ru.renda_familiar THEN 'renda_familiar' END,
            CASE WHEN lu.data_nascimento IS DISTINCT FROM ru.data_nascimento THEN 'data_nascimento' END,
            CASE WHEN lu.altura IS DISTINCT FROM ru.altura THEN 'altura' END,
            CASE WHEN lu.peso IS DISTINCT FROM ru.peso THEN 'peso' END,
            CASE WHEN lu.pressao_sistolica IS DISTINCT FROM ru.pressao_sistolica THEN 'pressao_sistolica' END,
            CASE WHEN lu.n_atendimentos_hospital IS DISTINCT FROM ru.n_atendimentos_hospital THEN 'n_atendimentos_hospital' END,
            CASE WHEN lu.observacao IS DISTINCT FROM ru.observacao THEN 'observacao' END,
            CASE WHEN lu.updated_at IS DISTINCT FROM ru.updated_at THEN 'updated_at' END,
            CASE WHEN ru.equipe IS NOT NULL THEN 'equipe' END
        ], lambda x: x IS NOT NULL) AS alteradas
    FROM lu JOIN ru ON lu.id_paciente IS NOT DISTINCT FROM ru.id_paciente
),
changes AS (
    SELECT id_paciente, l_ordem, r_ordem, CASE WHEN len(alteradas) > 0 THEN 'update' ELSE 'same' END AS acao, alteradas FROM pairs
    UNION ALL
    SELECT id_paciente, ordem, NULL::BIGINT, 'delete', []::VARCHAR[] FROM cadastro_pai WHERE ordem NOT IN (SELECT l_ordem FROM pairs)
    UNION ALL
    SELECT id_paciente, NULL::BIGINT, ordem, 'insert', []::VARCHAR[] FROM cadastro_remoto WHERE ordem NOT IN (SELECT r_ordem FROM pairs)
)

SELECT c.acao, CASE WHEN c.acao = 'insert' THEN r.id_paciente ELSE p.id_paciente END AS id_paciente, c.l_ordem, c.r_ordem,
    CASE WHEN c.acao = 'update' THEN list_transform(c.alteradas, lambda x: {'coluna': x, 'valor': MAP {'id_paciente': CAST(r.id_paciente AS VARCHAR), 'sexo': CAST(r.sexo AS VARCHAR), 'bairro': CAST(r.bairro AS VARCHAR), 'raca_cor': CAST(r.raca_cor AS VARCHAR), 'nivel_escolaridade': CAST(r.nivel_escolaridade AS VARCHAR), 'religiao': CAST(r.religiao AS VARCHAR), 'renda_familiar': CAST(r.renda_familiar AS VARCHAR), 'data_nascimento': CAST(r.data_nascimento AS VARCHAR), 'altura': CAST(r.altura AS VARCHAR), 'peso': CAST(r.peso AS VARCHAR), 'pressao_sistolica': CAST(r.pressao_sistolica AS VARCHAR), 'n_atendimentos_hospital': CAST(r.n_atendimentos_hospital AS VARCHAR), 'observacao': CAST(r.observacao AS VARCHAR), 'updated_at': CAST(r.updated_at AS VARCHAR), 'equipe': CAST(r.equipe AS VARCHAR)}[x]})
         WHEN c.acao = 'insert' THEN [{'coluna': 'id_paciente', 'valor': CAST(r.id_paciente AS VARCHAR)}, {'coluna': 'sexo', 'valor': CAST(r.sexo AS VARCHAR)}, {'coluna': 'bairro', 'valor': CAST(r.bairro AS VARCHAR)}, {'coluna': 'raca_cor', 'valor': CAST(r.raca_cor AS VARCHAR)}, {'coluna': 'nivel_escolaridade', 'valor': CAST(r.nivel_escolaridade AS VARCHAR)}, {'coluna': 'religiao', 'valor': CAST(r.religiao AS VARCHAR)}, {'coluna': 'renda_familiar', 'valor': CAST(r.renda_familiar AS VARCHAR)}, {'coluna': 'data_nascimento', 'valor': CAST(r.data_nascimento AS VARCHAR)}, {'coluna': 'altura', 'valor': CAST(r.altura AS VARCHAR)}, {'coluna': 'peso', 'valor': CAST(r.peso AS VARCHAR)}, {'coluna': 'pressao_sistolica', 'valor': CAST(r.pressao_sistolica AS VARCHAR)}, {'coluna': 'n_atendimentos_hospital', 'valor': CAST(r.n_atendimentos_hospital AS VARCHAR)}, {'coluna': 'observacao', 'valor': CAST(r.observacao AS VARCHAR)}, {'coluna': 'updated_at', 'valor': CAST(r.updated_at AS VARCHAR)}, {'coluna': 'equipe', 'valor': CAST(r.equipe AS VARCHAR)}]
         ELSE NULL END AS valores
FROM changes c
LEFT JOIN cadastro_pai p ON p.ordem = c.l_ordem
LEFT JOIN cadastro_remoto r ON r.ordem = c.r_ordem
WHERE c.acao <> 'same'
