-- Parent rows with their local and remote partners (ids unique in each pair), then each side's inserts.
WITH pc AS (SELECT id_paciente, count(*) AS n FROM cadastro_pai GROUP BY id_paciente),
lc AS (SELECT id_paciente, count(*) AS n FROM cadastro_local GROUP BY id_paciente),
rc AS (SELECT id_paciente, count(*) AS n FROM cadastro_remoto GROUP BY id_paciente),
pl AS (
    SELECT p.ordem AS p_ordem, l.ordem AS l_ordem
    FROM cadastro_pai p JOIN cadastro_local l ON p.id_paciente IS NOT DISTINCT FROM l.id_paciente
    JOIN pc ON pc.id_paciente IS NOT DISTINCT FROM p.id_paciente JOIN lc ON lc.id_paciente IS NOT DISTINCT FROM l.id_paciente
    WHERE pc.n = 1 AND lc.n = 1
),
pr AS (
    SELECT p.ordem AS p_ordem, r.ordem AS r_ordem
    FROM cadastro_pai p JOIN cadastro_remoto r ON p.id_paciente IS NOT DISTINCT FROM r.id_paciente
    JOIN pc ON pc.id_paciente IS NOT DISTINCT FROM p.id_paciente JOIN rc ON rc.id_paciente IS NOT DISTINCT FROM r.id_paciente
    WHERE pc.n = 1 AND rc.n = 1
)
SELECT p.id_paciente, p.ordem AS p_ordem, pl.l_ordem, pr.r_ordem
FROM cadastro_pai p LEFT JOIN pl ON pl.p_ordem = p.ordem LEFT JOIN pr ON pr.p_ordem = p.ordem
UNION ALL
SELECT l.id_paciente, NULL, l.ordem, NULL FROM cadastro_local l WHERE l.ordem NOT IN (SELECT l_ordem FROM pl)
UNION ALL
SELECT r.id_paciente, NULL, NULL, r.ordem FROM cadastro_remoto r WHERE r.ordem NOT IN (SELECT r_ordem FROM pr)
