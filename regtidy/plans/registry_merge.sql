-- Three-way merge of local and remote against the parent, with a conflict flag per row.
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
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_id_paciente ELSE r_id_paciente END) WHEN r_id_paciente IS NOT DISTINCT FROM p_id_paciente THEN l_id_paciente WHEN l_id_paciente IS NOT DISTINCT FROM p_id_paciente THEN r_id_paciente WHEN l_id_paciente IS NOT DISTINCT FROM r_id_paciente THEN l_id_paciente ELSE l_id_paciente END AS id_paciente,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_sexo ELSE r_sexo END) WHEN r_sexo IS NOT DISTINCT FROM p_sexo THEN l_sexo WHEN l_sexo IS NOT DISTINCT FROM p_sexo THEN r_sexo WHEN l_sexo IS NOT DISTINCT FROM r_sexo THEN l_sexo ELSE l_sexo END AS sexo,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_bairro ELSE r_bairro END) WHEN r_bairro IS NOT DISTINCT FROM p_bairro THEN l_bairro WHEN l_bairro IS NOT DISTINCT FROM p_bairro THEN r_bairro WHEN l_bairro IS NOT DISTINCT FROM r_bairro THEN l_bairro ELSE l_bairro END AS bairro,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_raca_cor ELSE r_raca_cor END) WHEN r_raca_cor IS NOT DISTINCT FROM p_raca_cor THEN l_raca_cor WHEN l_raca_cor IS NOT DISTINCT FROM p_raca_cor THEN r_raca_cor WHEN l_raca_cor IS NOT DISTINCT FROM r_raca_cor THEN l_raca_cor ELSE l_raca_cor END AS raca_cor,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_religiao ELSE r_religiao END) WHEN r_religiao IS NOT DISTINCT FROM p_religiao THEN l_religiao WHEN l_religiao IS NOT DISTINCT FROM p_religiao THEN r_religiao WHEN l_religiao IS NOT DISTINCT FROM r_religiao THEN l_religiao ELSE l_religiao END AS religiao,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_renda_familiar ELSE r_renda_familiar END) WHEN r_renda_familiar IS NOT DISTINCT FROM p_renda_familiar THEN l_renda_familiar WHEN l_renda_familiar IS NOT DISTINCT FROM p_renda_familiar THEN r_renda_familiar WHEN l_renda_familiar IS NOT DISTINCT FROM r_renda_familiar THEN l_renda_familiar ELSE l_renda_familiar END AS renda_familiar,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_data_nascimento ELSE r_data_nascimento END) WHEN r_data_nascimento IS NOT DISTINCT FROM p_data_nascimento THEN l_data_nascimento WHEN l_data_nascimento IS NOT DISTINCT FROM p_data_nascimento THEN r_data_nascimento WHEN l_data_nascimento IS NOT DISTINCT FROM r_data_nascimento THEN l_data_nascimento ELSE l_data_nascimento END AS data_nascimento,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_altura ELSE r_altura END) WHEN r_altura IS NOT DISTINCT FROM p_altura THEN l_altura WHEN l_altura IS NOT DISTINCT FROM p_altura THEN r_altura WHEN l_altura IS NOT DISTINCT FROM r_altura THEN l_altura ELSE l_altura END AS altura,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_peso ELSE r_peso END) WHEN r_peso IS NOT DISTINCT FROM p_peso THEN l_peso WHEN l_peso IS NOT DISTINCT FROM p_peso THEN r_peso WHEN l_peso IS NOT DISTINCT FROM r_peso THEN l_peso ELSE l_peso END AS peso,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_pressao_sistolica ELSE r_pressao_sistolica END) WHEN r_pressao_sistolica IS NOT DISTINCT FROM p_pressao_sistolica THEN l_pressao_sistolica WHEN l_pressao_sistolica IS NOT DISTINCT FROM p_pressao_sistolica THEN r_pressao_sistolica WHEN l_pressao_sistolica IS NOT DISTINCT FROM r_pressao_sistolica THEN l_pressao_sistolica ELSE l_pressao_sistolica END AS pressao_sistolica,
    CAST(CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_n_atendimentos_hospital ELSE r_n_atendimentos_hospital END) WHEN r_n_atendimentos_hospital IS NOT DISTINCT FROM p_n_atendimentos_hospital THEN l_n_atendimentos_hospital WHEN l_n_atendimentos_hospital IS NOT DISTINCT FROM p_n_atendimentos_hospital THEN r_n_atendimentos_hospital WHEN l_n_atendimentos_hospital IS NOT DISTINCT FROM r_n_atendimentos_hospital THEN l_n_atendimentos_hospital ELSE l_n_atendimentos_hospital END AS BIGINT) AS n_atendimentos_hospital,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_observacao ELSE r_observacao END) WHEN r_observacao IS NOT DISTINCT FROM p_observacao THEN l_observacao WHEN l_observacao IS NOT DISTINCT FROM p_observacao THEN r_observacao WHEN l_observacao IS NOT DISTINCT FROM r_observacao THEN l_observacao ELSE l_observacao END AS observacao,
    CASE WHEN p_ordem IS NULL THEN (CASE WHEN l_ordem IS NOT NULL THEN l_updated_at ELSE r_updated_at END) WHEN r_updated_at IS NOT DISTINCT FROM p_updated_at THEN l_updated_at WHEN l_updated_at IS NOT DISTINCT FROM p_updated_at THEN r_updated_at WHEN l_updated_at IS NOT DISTINCT FROM r_updated_at THEN l_updated_at ELSE l_updated_at END AS updated_at,
    r_nivel_escolaridade AS nivel_escolaridade, r_equipe AS equipe,
    (p_ordem IS NOT NULL AND ((r_id_paciente IS DISTINCT FROM p_id_paciente AND l_id_paciente IS DISTINCT FROM p_id_paciente AND l_id_paciente IS DISTINCT FROM r_id_paciente) OR (r_sexo IS DISTINCT FROM p_sexo AND l_sexo IS DISTINCT FROM p_sexo AND l_sexo IS DISTINCT FROM r_sexo) OR (r_bairro IS DISTINCT FROM p_bairro AND l_bairro IS DISTINCT FROM p_bairro AND l_bairro IS DISTINCT FROM r_bairro) OR (r_raca_cor IS DISTINCT FROM p_raca_cor AND l_raca_cor IS DISTINCT FROM p_raca_cor AND l_raca_cor IS DISTINCT FROM r_raca_cor) OR (r_religiao IS DISTINCT FROM p_religiao AND l_religiao IS DISTINCT FROM p_religiao AND l_religiao IS DISTINCT FROM r_religiao) OR (r_renda_familiar IS DISTINCT FROM p_renda_familiar AND l_renda_familiar IS DISTINCT FROM p_renda_familiar AND l_renda_familiar IS DISTINCT FROM r_renda_familiar) OR (r_data_nascimento IS DISTINCT FROM p_data_nascimento AND l_data_nascimento IS DISTINCT FROM p_data_nascimento AND l_data_nascimento IS DISTINCT FROM r_data_nascimento) OR (r_altura IS DISTINCT FROM p_altura AND l_altura IS DISTINCT FROM p_altura AND l_altura IS DISTINCT FROM r_altura) OR (r_peso IS DISTINCT FROM p_peso AND l_peso IS DISTINCT FROM p_peso AND l_peso IS DISTINCT FROM r_peso) OR (r_pressao_sistolica IS DISTINCT FROM p_pressao_sistolica AND l_pressao_sistolica IS DISTINCT FROM p_pressao_sistolica AND l_pressao_sistolica IS DISTINCT FROM r_pressao_sistolica) OR (r_n_atendimentos_hospital IS DISTINCT FROM p_n_atendimentos_hospital AND l_n_atendimentos_hospital IS DISTINCT FROM p_n_atendimentos_hospital AND l_n_atendimentos_hospital IS DISTINCT FROM r_n_atendimentos_hospital) OR (r_observacao IS DISTINCT FROM p_observacao AND l_observacao IS DISTINCT FROM p_observacao AND l_observacao IS DISTINCT FROM r_observacao) OR (r_updated_at IS DISTINCT FROM p_updated_at AND l_updated_at IS DISTINCT FROM p_updated_at AND l_updated_at IS DISTINCT FROM r_updated_at))) AS conflito
FROM j
WHERE p_ordem IS NULL OR (l_ordem IS NOT NULL AND r_ordem IS NOT NULL)
