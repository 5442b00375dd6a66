-- Inserted (id absent from parent), deleted (id absent from remote) and updated (unique-id pairs that differ) rows.
WITH lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente),
lu AS (SELECT p.* FROM cadastro_pai p JOIN lc ON p.id_paciente IS NOT DISTINCT FROM lc.id_paciente WHERE lc.n = 1),
ru AS (SELECT r.* FROM cadastro_remoto r JOIN rc ON r.id_paciente IS NOT DISTINCT FROM rc.id_paciente WHERE rc.n = 1)
SELECT 'update' AS acao, lu.id_paciente, lu.ordem AS l_ordem, ru.ordem AS r_ordem
FROM lu JOIN ru ON lu.id_paciente IS NOT DISTINCT FROM ru.id_paciente
WHERE lu.sexo IS DISTINCT FROM ru.sexo OR lu.bairro IS DISTINCT FROM ru.bairro OR lu.raca_cor IS DISTINCT FROM ru.raca_cor
   OR lu.religiao IS DISTINCT FROM ru.religiao OR lu.renda_familiar IS DISTINCT FROM ru.renda_familiar
   OR lu.data_nascimento IS DISTINCT FROM ru.data_nascimento OR lu.altura IS DISTINCT FROM ru.altura
   OR lu.peso IS DISTINCT FROM ru.peso OR lu.pressao_sistolica IS DISTINCT FROM ru.pressao_sistolica
   OR lu.n_atendimentos_hospital IS DISTINCT FROM ru.n_atendimentos_hospital OR lu.observacao IS DISTINCT FROM ru.observacao
   OR lu.updated_at IS DISTINCT FROM ru.updated_at OR ru.nivel_escolaridade IS NOT NULL OR ru.equipe IS NOT NULL
UNION ALL
SELECT 'insert', r.id_paciente, NULL::BIGINT, r.ordem FROM cadastro_remoto r
WHERE NOT EXISTS (SELECT 1 FROM cadastro_pai p WHERE p.id_paciente IS NOT DISTINCT FROM r.id_paciente)
UNION ALL
SELECT 'delete', p.id_paciente, p.ordem, NULL::BIGINT FROM cadastro_pai p
WHERE NOT EXISTS (SELECT 1 FROM cadastro_remoto r WHERE r.id_paciente IS NOT DISTINCT FROM p.id_paciente)
