-- Parent rows in the remote layout: escolaridade renamed, equipe added, visit count as int.
SELECT id_paciente, ordem, sexo, bairro, raca_cor, escolaridade AS nivel_escolaridade, religiao, renda_familiar,
       data_nascimento, altura, peso, pressao_sistolica, CAST(n_atendimentos_hospital AS INTEGER) AS n_atendimentos_hospital,
       observacao, updated_at, CAST(NULL AS VARCHAR) AS equipe
FROM cadastro_pai
