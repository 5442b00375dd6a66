-- Column additions ('+++'), removals ('---') and moves (':') from the parent to local and to remote.
WITH cols AS (
    SELECT table_name AS t, column_name AS c, CAST(ordinal_position AS INTEGER) AS p
    FROM information_schema.columns WHERE table_name IN ('cadastro_pai', 'cadastro_local', 'cadastro_remoto')
),
pairs AS (SELECT 'local' AS versao, 'cadastro_local' AS t UNION ALL SELECT 'remoto', 'cadastro_remoto'),
base AS (
    SELECT v.versao, l.c AS coluna, l.p AS l_pos, r.p AS r_pos
    FROM pairs v CROSS JOIN (SELECT c, p FROM cols WHERE t = 'cadastro_pai') l
    LEFT JOIN cols r ON r.t = v.t AND r.c = l.c
    UNION ALL
    SELECT v.versao, r.c, NULL, r.p
    FROM pairs v JOIN cols r ON r.t = v.t
    WHERE r.c NOT IN (SELECT c FROM cols WHERE t = 'cadastro_pai')
),
ranked AS (
    SELECT *,
        CASE WHEN l_pos IS NOT NULL AND r_pos IS NOT NULL THEN row_number() OVER (PARTITION BY versao, l_pos IS NOT NULL AND r_pos IS NOT NULL ORDER BY l_pos) END AS lr,
        CASE WHEN l_pos IS NOT NULL AND r_pos IS NOT NULL THEN row_number() OVER (PARTITION BY versao, l_pos IS NOT NULL AND r_pos IS NOT NULL ORDER BY r_pos) END AS rr
    FROM base
)
SELECT versao, coluna, l_pos, r_pos,
    CASE WHEN l_pos IS NULL THEN '+++' WHEN r_pos IS NULL THEN '---' WHEN lr <> rr THEN ':' ELSE '' END AS marca
FROM ranked
