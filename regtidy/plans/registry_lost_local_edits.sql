-- Parent rows edited locally but deleted by remote, with the edited columns in local order.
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
),
al AS (
SELECT p.id_paciente, p.ordem AS p_ordem, pl.l_ordem, pr.r_ordem
FROM cadastro_pai p LEFT JOIN pl ON pl.p_ordem = p.ordem LEFT JOIN pr ON pr.p_ordem = p.ordem
UNION ALL
SELECT l.id_paciente, NULL, l.ordem, NULL FROM cadastro_local l WHERE l.ordem NOT IN (SELECT l_ordem FROM pl)
UNION ALL
SELECT r.id_paciente, NULL, NULL, r.ordem FROM cadastro_remoto r WHERE r.ordem NOT IN (SELECT r_ordem FROM pr)
),
j AS (
    SELECT al.p_ordem, al.l_ordem, al.r_ordem, al.id_paciente AS al_id,
        p.id_paciente AS p_id_paciente,
        p.sexo AS p_sexo,
        p.bairro AS p_bairro,
        p.raca_cor AS p_raca_cor,
        p.escolaridade AS p_escolaridade,
        p.religiao AS p_religiao,
        p.renda_familiar AS p_renda_familiar,
        p.data_nascimento AS p_data_nascimento,
        p.peso AS p_peso,
        p.altura AS p_altura,
        p.pressao_sistolica AS p_pressao_sistolica,
        p.n_atendimentos_hospital AS p_n_atendimentos_hospital,
        p.observacao AS p_observacao,
        p.updated_at AS p_updated_at,
        l.id_paciente AS l_id_paciente,
        l.sexo AS l_sexo,
        l.bairro AS l_bairro,
        l.raca_cor AS l_raca_cor,
        l.escolaridade AS l_escolaridade,
        l.religiao AS l_religiao,
        l.renda_familiar AS l_renda_familiar,
        l.data_nascimento AS l_data_nascimento,
        l.peso AS l_peso,
        l.altura AS l_altura,
        l.pressao_sistolica AS l_pressao_sistolica,
        l.n_atendimentos_hospital AS l_n_atendimentos_hospital,
        l.observacao AS l_observacao,
        l.updated_at AS l_updated_at,
        r.id_paciente AS r_id_paciente,
        r.sexo AS r_sexo,
        r.bairro AS r_bairro,
        r.raca_cor AS r_raca_cor,
        r.religiao AS r_religiao,
        r.renda_familiar AS r_renda_familiar,
        r.data_nascimento AS r_data_nascimento,
        r.altura AS r_altura,
        r.peso AS r_peso,
        r.pressao_sistolica AS r_pressao_sistolica,
        r.n_atendimentos_hospital AS r_n_atendimentos_hospital,
        r.observacao AS r_observacao,
        r.updated_at AS r_updated_at,
        r.nivel_escolaridade AS r_nivel_escolaridade,
        r.equipe AS r_equipe
    FROM al
    LEFT JOIN cadastro_pai p ON p.ordem = al.p_ordem
    LEFT JOIN cadastro_local l ON l.ordem = al.l_ordem
    LEFT JOIN cadastro_remoto r ON r.ordem = al.r_ordem
)
SELECT p_ordem, l_ordem, p_id_paciente AS id_paciente, alteradas FROM (
    SELECT p_ordem, l_ordem, p_id_paciente, list_filter([
        CASE WHEN l_id_paciente IS DISTINCT FROM p_id_paciente THEN 'id_paciente' END,
        CASE WHEN l_sexo IS DISTINCT FROM p_sexo THEN 'sexo' END,
        CASE WHEN l_bairro IS DISTINCT FROM p_bairro THEN 'bairro' END,
        CASE WHEN l_raca_cor IS DISTINCT FROM p_raca_cor THEN 'raca_cor' END,
        CASE WHEN l_escolaridade IS DISTINCT FROM p_escolaridade THEN 'escolaridade' END,
        CASE WHEN l_religiao IS DISTINCT FROM p_religiao THEN 'religiao' END,
        CASE WHEN l_renda_familiar IS DISTINCT FROM p_renda_familiar THEN 'renda_familiar' END,
        CASE WHEN l_data_nascimento IS DISTINCT FROM p_data_nascimento THEN 'data_nascimento' END,
        CASE WHEN l_peso IS DISTINCT FROM p_peso THEN 'peso' END,
        CASE WHEN l_altura IS DISTINCT FROM p_altura THEN 'altura' END,
        CASE WHEN l_pressao_sistolica IS DISTINCT FROM p_pressao_sistolica THEN 'pressao_sistolica' END,
        CASE WHEN l_n_atendimentos_hospital IS DISTINCT FROM p_n_atendimentos_hospital THEN 'n_atendimentos_hospital' END,
        CASE WHEN l_observacao IS DISTINCT FROM p_observacao THEN 'observacao' END,
        CASE WHEN l_updated_at IS DISTINCT FROM p_updated_at THEN 'updated_at' END
    ], lambda x: x IS NOT NULL) AS alteradas
    FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NULL
) WHERE len(alteradas) > 0
