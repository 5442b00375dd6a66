-- Parent-only columns matched to remote-only columns by agreement (as text) over rows paired by unique id.
WITH lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente),
pairs AS (
    SELECT p.escolaridade, r.nivel_escolaridade, r.equipe
    FROM cadastro_pai p JOIN cadastro_remoto r ON p.id_paciente IS NOT DISTINCT FROM r.id_paciente
    JOIN lc ON lc.id_paciente IS NOT DISTINCT FROM p.id_paciente JOIN rc ON rc.id_paciente IS NOT DISTINCT FROM r.id_paciente
    WHERE lc.n = 1 AND rc.n = 1
),
scores AS (
    SELECT 'escolaridade' AS l_coluna, 'nivel_escolaridade' AS r_coluna, 1 AS rp,
        avg(CASE WHEN escolaridade IS NOT DISTINCT FROM nivel_escolaridade THEN 1.0 ELSE 0.0 END) AS concordancia FROM pairs
    UNION ALL
    SELECT 'escolaridade', 'equipe', 2, avg(CASE WHEN escolaridade IS NOT DISTINCT FROM equipe THEN 1.0 ELSE 0.0 END) FROM pairs
)
SELECT l_coluna, r_coluna, CAST(concordancia AS DOUBLE) AS concordancia FROM scores
WHERE concordancia > 0.5
QUALIFY row_number() OVER (PARTITION BY l_coluna ORDER BY concordancia DESC, rp) = 1
