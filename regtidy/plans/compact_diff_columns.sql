-- Remote columns a compact diff keeps: the key, changed columns and their neighbours.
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
,
pos AS (SELECT column_name AS coluna, CAST(ordinal_position AS INTEGER) AS r_pos FROM information_schema.columns WHERE table_name = 'cadastro_remoto'),
changed AS (SELECT DISTINCT unnest(alteradas) AS c FROM changes WHERE acao = 'update'),
hit AS (SELECT p.r_pos FROM pos p LEFT JOIN changed ON changed.c = p.coluna WHERE changed.c IS NOT NULL OR p.coluna = 'id_paciente')
SELECT coluna, r_pos,
    EXISTS (SELECT 1 FROM hit WHERE abs(hit.r_pos - pos.r_pos) <= 1) AS mantida
FROM pos
