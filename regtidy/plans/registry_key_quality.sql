-- Largest id frequency in either version, ids unique in both, and their share of parent rows.
WITH lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente)
SELECT
    CAST(greatest((SELECT max(n) FROM lc), (SELECT max(n) FROM rc)) AS BIGINT) AS top_freq,
    CAST((SELECT count(*) FROM lc JOIN rc ON lc.id_paciente IS NOT DISTINCT FROM rc.id_paciente WHERE lc.n = 1 AND rc.n = 1) AS BIGINT) AS n_unicos,
    (SELECT count(*) FROM lc JOIN rc ON lc.id_paciente IS NOT DISTINCT FROM rc.id_paciente WHERE lc.n = 1 AND rc.n = 1)::DOUBLE
        / (SELECT count(*) FROM cadastro_pai) AS qualidade
