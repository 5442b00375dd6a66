-- Non-null ids on two or more raw rows: rows, distinct rows, first and last update.
WITH d AS (SELECT DISTINCT * FROM ficha_raw WHERE id_paciente IS NOT NULL)
SELECT f.id_paciente, CAST(count(*) AS BIGINT) AS n_linhas,
       CAST((SELECT count(*) FROM d WHERE d.id_paciente = f.id_paciente) AS BIGINT) AS n_distintas,
       min(f.updated_at) AS primeira, max(f.updated_at) AS ultima
FROM ficha_raw f WHERE f.id_paciente IS NOT NULL
GROUP BY f.id_paciente HAVING count(*) >= 2
