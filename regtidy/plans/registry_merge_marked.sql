-- Three-way merge as text, conflicting cells written '((( parent ))) local /// remote'.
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
SELECT p_ordem, l_ordem, r_ordem,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_id_paciente AS VARCHAR) ELSE CAST(r_id_paciente AS VARCHAR) END) WHEN r_id_paciente IS NOT DISTINCT FROM p_id_paciente THEN CAST(l_id_paciente AS VARCHAR) WHEN l_id_paciente IS NOT DISTINCT FROM p_id_paciente THEN CAST(r_id_paciente AS VARCHAR) WHEN l_id_paciente IS NOT DISTINCT FROM r_id_paciente THEN CAST(l_id_paciente AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_id_paciente AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_id_paciente AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_id_paciente AS VARCHAR), 'NULL') END AS id_paciente,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_sexo AS VARCHAR) ELSE CAST(r_sexo AS VARCHAR) END) WHEN r_sexo IS NOT DISTINCT FROM p_sexo THEN CAST(l_sexo AS VARCHAR) WHEN l_sexo IS NOT DISTINCT FROM p_sexo THEN CAST(r_sexo AS VARCHAR) WHEN l_sexo IS NOT DISTINCT FROM r_sexo THEN CAST(l_sexo AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_sexo AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_sexo AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_sexo AS VARCHAR), 'NULL') END AS sexo,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_bairro AS VARCHAR) ELSE CAST(r_bairro AS VARCHAR) END) WHEN r_bairro IS NOT DISTINCT FROM p_bairro THEN CAST(l_bairro AS VARCHAR) WHEN l_bairro IS NOT DISTINCT FROM p_bairro THEN CAST(r_bairro AS VARCHAR) WHEN l_bairro IS NOT DISTINCT FROM r_bairro THEN CAST(l_bairro AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_bairro AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_bairro AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_bairro AS VARCHAR), 'NULL') END AS bairro,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_raca_cor AS VARCHAR) ELSE CAST(r_raca_cor AS VARCHAR) END) WHEN r_raca_cor IS NOT DISTINCT FROM p_raca_cor THEN CAST(l_raca_cor AS VARCHAR) WHEN l_raca_cor IS NOT DISTINCT FROM p_raca_cor THEN CAST(r_raca_cor AS VARCHAR) WHEN l_raca_cor IS NOT DISTINCT FROM r_raca_cor THEN CAST(l_raca_cor AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_raca_cor AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_raca_cor AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_raca_cor AS VARCHAR), 'NULL') END AS raca_cor,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_religiao AS VARCHAR) ELSE CAST(r_religiao AS VARCHAR) END) WHEN r_religiao IS NOT DISTINCT FROM p_religiao THEN CAST(l_religiao AS VARCHAR) WHEN l_religiao IS NOT DISTINCT FROM p_religiao THEN CAST(r_religiao AS VARCHAR) WHEN l_religiao IS NOT DISTINCT FROM r_religiao THEN CAST(l_religiao AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_religiao AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_religiao AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_religiao AS VARCHAR), 'NULL') END AS religiao,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_renda_familiar AS VARCHAR) ELSE CAST(r_renda_familiar AS VARCHAR) END) WHEN r_renda_familiar IS NOT DISTINCT FROM p_renda_familiar THEN CAST(l_renda_familiar AS VARCHAR) WHEN l_renda_familiar IS NOT DISTINCT FROM p_renda_familiar THEN CAST(r_renda_familiar AS VARCHAR) WHEN l_renda_familiar IS NOT DISTINCT FROM r_renda_familiar THEN CAST(l_renda_familiar AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_renda_familiar AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_renda_familiar AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_renda_familiar AS VARCHAR), 'NULL') END AS renda_familiar,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_data_nascimento AS VARCHAR) ELSE CAST(r_data_nascimento AS VARCHAR) END) WHEN r_data_nascimento IS NOT DISTINCT FROM p_data_nascimento THEN CAST(l_data_nascimento AS VARCHAR) WHEN l_data_nascimento IS NOT DISTINCT FROM p_data_nascimento THEN CAST(r_data_nascimento AS VARCHAR) WHEN l_data_nascimento IS NOT DISTINCT FROM r_data_nascimento THEN CAST(l_data_nascimento AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_data_nascimento AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_data_nascimento AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_data_nascimento AS VARCHAR), 'NULL') END AS data_nascimento,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_altura AS VARCHAR) ELSE CAST(r_altura AS VARCHAR) END) WHEN r_altura IS NOT DISTINCT FROM p_altura THEN CAST(l_altura AS VARCHAR) WHEN l_altura IS NOT DISTINCT FROM p_altura THEN CAST(r_altura AS VARCHAR) WHEN l_altura IS NOT DISTINCT FROM r_altura THEN CAST(l_altura AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_altura AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_altura AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_altura AS VARCHAR), 'NULL') END AS altura,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_peso AS VARCHAR) ELSE CAST(r_peso AS VARCHAR) END) WHEN r_peso IS NOT DISTINCT FROM p_peso THEN CAST(l_peso AS VARCHAR) WHEN l_peso IS NOT DISTINCT FROM p_peso THEN CAST(r_peso AS VARCHAR) WHEN l_peso IS NOT DISTINCT FROM r_peso THEN CAST(l_peso AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_peso AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_peso AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_peso AS VARCHAR), 'NULL') END AS peso,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_pressao_sistolica AS VARCHAR) ELSE CAST(r_pressao_sistolica AS VARCHAR) END) WHEN r_pressao_sistolica IS NOT DISTINCT FROM p_pressao_sistolica THEN CAST(l_pressao_sistolica AS VARCHAR) WHEN l_pressao_sistolica IS NOT DISTINCT FROM p_pressao_sistolica THEN CAST(r_pressao_sistolica AS VARCHAR) WHEN l_pressao_sistolica IS NOT DISTINCT FROM r_pressao_sistolica THEN CAST(l_pressao_sistolica AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_pressao_sistolica AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_pressao_sistolica AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_pressao_sistolica AS VARCHAR), 'NULL') END AS pressao_sistolica,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_n_atendimentos_hospital AS VARCHAR) ELSE CAST(r_n_atendimentos_hospital AS VARCHAR) END) WHEN r_n_atendimentos_hospital IS NOT DISTINCT FROM p_n_atendimentos_hospital THEN CAST(l_n_atendimentos_hospital AS VARCHAR) WHEN l_n_atendimentos_hospital IS NOT DISTINCT FROM p_n_atendimentos_hospital THEN CAST(r_n_atendimentos_hospital AS VARCHAR) WHEN l_n_atendimentos_hospital IS NOT DISTINCT FROM r_n_atendimentos_hospital THEN CAST(l_n_atendimentos_hospital AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_n_atendimentos_hospital AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_n_atendimentos_hospital AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_n_atendimentos_hospital AS VARCHAR), 'NULL') END AS n_atendimentos_hospital,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_observacao AS VARCHAR) ELSE CAST(r_observacao AS VARCHAR) END) WHEN r_observacao IS NOT DISTINCT FROM p_observacao THEN CAST(l_observacao AS VARCHAR) WHEN l_observacao IS NOT DISTINCT FROM p_observacao THEN CAST(r_observacao AS VARCHAR) WHEN l_observacao IS NOT DISTINCT FROM r_observacao THEN CAST(l_observacao AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_observacao AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_observacao AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_observacao AS VARCHAR), 'NULL') END AS observacao,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN CAST(l_updated_at AS VARCHAR) ELSE CAST(r_updated_at AS VARCHAR) END) WHEN r_updated_at IS NOT DISTINCT FROM p_updated_at THEN CAST(l_updated_at AS VARCHAR) WHEN l_updated_at IS NOT DISTINCT FROM p_updated_at THEN CAST(r_updated_at AS VARCHAR) WHEN l_updated_at IS NOT DISTINCT FROM r_updated_at THEN CAST(l_updated_at AS VARCHAR) ELSE '((( ' || coalesce(CAST(p_updated_at AS VARCHAR), 'NULL') || ' ))) ' || coalesce(CAST(l_updated_at AS VARCHAR), 'NULL') || ' /// ' || coalesce(CAST(r_updated_at AS VARCHAR), 'NULL') END AS updated_at,
    r_nivel_escolaridade AS nivel_escolaridade, r_equipe AS equipe
FROM j
WHERE p_ordem IS NULL OR (l_ordem IS NOT NULL AND r_ordem IS NOT NULL)
