-- Cells that parent, local and remote all hold differently, values as text.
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
SELECT p_ordem, p_id_paciente AS id_paciente, 'id_paciente' AS coluna, CAST(p_id_paciente AS VARCHAR) AS valor_pai, CAST(l_id_paciente AS VARCHAR) AS valor_local, CAST(r_id_paciente AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_id_paciente IS DISTINCT FROM p_id_paciente AND l_id_paciente IS DISTINCT FROM p_id_paciente AND l_id_paciente IS DISTINCT FROM r_id_paciente)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'sexo' AS coluna, CAST(p_sexo AS VARCHAR) AS valor_pai, CAST(l_sexo AS VARCHAR) AS valor_local, CAST(r_sexo AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_sexo IS DISTINCT FROM p_sexo AND l_sexo IS DISTINCT FROM p_sexo AND l_sexo IS DISTINCT FROM r_sexo)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'bairro' AS coluna, CAST(p_bairro AS VARCHAR) AS valor_pai, CAST(l_bairro AS VARCHAR) AS valor_local, CAST(r_bairro AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_bairro IS DISTINCT FROM p_bairro AND l_bairro IS DISTINCT FROM p_bairro AND l_bairro IS DISTINCT FROM r_bairro)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'raca_cor' AS coluna, CAST(p_raca_cor AS VARCHAR) AS valor_pai, CAST(l_raca_cor AS VARCHAR) AS valor_local, CAST(r_raca_cor AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_raca_cor IS DISTINCT FROM p_raca_cor AND l_raca_cor IS DISTINCT FROM p_raca_cor AND l_raca_cor IS DISTINCT FROM r_raca_cor)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'religiao' AS coluna, CAST(p_religiao AS VARCHAR) AS valor_pai, CAST(l_religiao AS VARCHAR) AS valor_local, CAST(r_religiao AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_religiao IS DISTINCT FROM p_religiao AND l_religiao IS DISTINCT FROM p_religiao AND l_religiao IS DISTINCT FROM r_religiao)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'renda_familiar' AS coluna, CAST(p_renda_familiar AS VARCHAR) AS valor_pai, CAST(l_renda_familiar AS VARCHAR) AS valor_local, CAST(r_renda_familiar AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_renda_familiar IS DISTINCT FROM p_renda_familiar AND l_renda_familiar IS DISTINCT FROM p_renda_familiar AND l_renda_familiar IS DISTINCT FROM r_renda_familiar)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'data_nascimento' AS coluna, CAST(p_data_nascimento AS VARCHAR) AS valor_pai, CAST(l_data_nascimento AS VARCHAR) AS valor_local, CAST(r_data_nascimento AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_data_nascimento IS DISTINCT FROM p_data_nascimento AND l_data_nascimento IS DISTINCT FROM p_data_nascimento AND l_data_nascimento IS DISTINCT FROM r_data_nascimento)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'altura' AS coluna, CAST(p_altura AS VARCHAR) AS valor_pai, CAST(l_altura AS VARCHAR) AS valor_local, CAST(r_altura AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_altura IS DISTINCT FROM p_altura AND l_altura IS DISTINCT FROM p_altura AND l_altura IS DISTINCT FROM r_altura)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'peso' AS coluna, CAST(p_peso AS VARCHAR) AS valor_pai, CAST(l_peso AS VARCHAR) AS valor_local, CAST(r_peso AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_peso IS DISTINCT FROM p_peso AND l_peso IS DISTINCT FROM p_peso AND l_peso IS DISTINCT FROM r_peso)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'pressao_sistolica' AS coluna, CAST(p_pressao_sistolica AS VARCHAR) AS valor_pai, CAST(l_pressao_sistolica AS VARCHAR) AS valor_local, CAST(r_pressao_sistolica AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_pressao_sistolica IS DISTINCT FROM p_pressao_sistolica AND l_pressao_sistolica IS DISTINCT FROM p_pressao_sistolica AND l_pressao_sistolica IS DISTINCT FROM r_pressao_sistolica)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'n_atendimentos_hospital' AS coluna, CAST(p_n_atendimentos_hospital AS VARCHAR) AS valor_pai, CAST(l_n_atendimentos_hospital AS VARCHAR) AS valor_local, CAST(r_n_atendimentos_hospital AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_n_atendimentos_hospital IS DISTINCT FROM p_n_atendimentos_hospital AND l_n_atendimentos_hospital IS DISTINCT FROM p_n_atendimentos_hospital AND l_n_atendimentos_hospital IS DISTINCT FROM r_n_atendimentos_hospital)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'observacao' AS coluna, CAST(p_observacao AS VARCHAR) AS valor_pai, CAST(l_observacao AS VARCHAR) AS valor_local, CAST(r_observacao AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_observacao IS DISTINCT FROM p_observacao AND l_observacao IS DISTINCT FROM p_observacao AND l_observacao IS DISTINCT FROM r_observacao)
UNION ALL
SELECT p_ordem, p_id_paciente AS id_paciente, 'updated_at' AS coluna, CAST(p_updated_at AS VARCHAR) AS valor_pai, CAST(l_updated_at AS VARCHAR) AS valor_local, CAST(r_updated_at AS VARCHAR) AS valor_remoto FROM j WHERE p_ordem IS NOT NULL AND l_ordem IS NOT NULL AND r_ordem IS NOT NULL AND (r_updated_at IS DISTINCT FROM p_updated_at AND l_updated_at IS DISTINCT FROM p_updated_at AND l_updated_at IS DISTINCT FROM r_updated_at)
