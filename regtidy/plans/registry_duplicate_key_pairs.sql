-- Rows of repeated ids paired by occurrence order within the id.
WITH lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente),
ids AS (SELECT lc.id_paciente FROM lc JOIN rc ON lc.id_paciente IS NOT DISTINCT FROM rc.id_paciente WHERE lc.n > 1 OR rc.n > 1),
l AS (SELECT p.id_paciente, p.ordem, row_number() OVER (PARTITION BY p.id_paciente ORDER BY p.ordem) AS k
      FROM cadastro_pai p WHERE p.id_paciente IN (SELECT id_paciente FROM ids) OR (p.id_paciente IS NULL AND EXISTS (SELECT 1 FROM ids WHERE id_paciente IS NULL))),
r AS (SELECT q.id_paciente, q.ordem, row_number() OVER (PARTITION BY q.id_paciente ORDER BY q.ordem) AS k
      FROM cadastro_remoto q WHERE q.id_paciente IN (SELECT id_paciente FROM ids) OR (q.id_paciente IS NULL AND EXISTS (SELECT 1 FROM ids WHERE id_paciente IS NULL)))
SELECT coalesce(l.id_paciente, r.id_paciente) AS id_paciente, l.ordem AS l_ordem, r.ordem AS r_ordem
FROM l FULL OUTER JOIN r ON l.id_paciente IS NOT DISTINCT FROM r.id_paciente AND l.k = r.k
