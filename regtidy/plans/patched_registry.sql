-- The parent patched to the remote version: the remote rows without their position.
SELECT id_paciente, sexo, bairro, raca_cor, nivel_escolaridade, religiao, renda_familiar, data_nascimento,
       altura, peso, pressao_sistolica, n_atendimentos_hospital, observacao, updated_at, equipe
FROM cadastro_remoto
