-- Top five shared columns (not ordem) by distinct values in parent plus in remote, null counted as a value.
WITH counts AS (
    SELECT 'id_paciente' AS coluna, 1 AS i, (SELECT count(DISTINCT id_paciente) + max(CASE WHEN id_paciente IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT id_paciente) + max(CASE WHEN id_paciente IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto) AS d
    UNION ALL SELECT 'sexo', 3, (SELECT count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'bairro', 4, (SELECT count(DISTINCT bairro) + max(CASE WHEN bairro IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT bairro) + max(CASE WHEN bairro IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'raca_cor', 5, (SELECT count(DISTINCT raca_cor) + max(CASE WHEN raca_cor IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT raca_cor) + max(CASE WHEN raca_cor IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'religiao', 7, (SELECT count(DISTINCT religiao) + max(CASE WHEN religiao IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT religiao) + max(CASE WHEN religiao IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'renda_familiar', 8, (SELECT count(DISTINCT renda_familiar) + max(CASE WHEN renda_familiar IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT renda_familiar) + max(CASE WHEN renda_familiar IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'data_nascimento', 9, (SELECT count(DISTINCT data_nascimento) + max(CASE WHEN data_nascimento IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT data_nascimento) + max(CASE WHEN data_nascimento IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'altura', 10, (SELECT count(DISTINCT altura) + max(CASE WHEN altura IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT altura) + max(CASE WHEN altura IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'peso', 11, (SELECT count(DISTINCT peso) + max(CASE WHEN peso IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT peso) + max(CASE WHEN peso IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'pressao_sistolica', 12, (SELECT count(DISTINCT pressao_sistolica) + max(CASE WHEN pressao_sistolica IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT pressao_sistolica) + max(CASE WHEN pressao_sistolica IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'n_atendimentos_hospital', 13, (SELECT count(DISTINCT n_atendimentos_hospital) + max(CASE WHEN n_atendimentos_hospital IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT n_atendimentos_hospital) + max(CASE WHEN n_atendimentos_hospital IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'observacao', 14, (SELECT count(DISTINCT observacao) + max(CASE WHEN observacao IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT observacao) + max(CASE WHEN observacao IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
    UNION ALL SELECT 'updated_at', 15, (SELECT count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) FROM cadastro_pai) + (SELECT count(DISTINCT updated_at) + max(CASE WHEN updated_at IS NULL THEN 1 ELSE 0 END) FROM cadastro_remoto)
)
SELECT CAST(row_number() OVER (ORDER BY d DESC, i) AS INTEGER) AS posto, coluna, CAST(d AS BIGINT) AS distintos
FROM counts QUALIFY posto <= 5
