-- Columns in both parent and remote whose data type differs.
WITH cols AS (
    SELECT table_name AS t, column_name AS c,
        CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                       ELSE lower(data_type) END AS tipo
    FROM information_schema.columns WHERE table_name IN ('cadastro_pai', 'cadastro_remoto')
)
SELECT l.c AS coluna, 'tipo' AS propriedade, l.tipo AS l_valor, r.tipo AS r_valor
FROM cols l JOIN cols r ON l.c = r.c AND l.t = 'cadastro_pai' AND r.t = 'cadastro_remoto'
WHERE l.tipo <> r.tipo
