-- Parent and local equal in columns (name, type, order) and in rows (as multisets).
WITH cols AS (
    SELECT (SELECT list(column_name || ':' || data_type ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'cadastro_pai')
         = (SELECT list(column_name || ':' || data_type ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'cadastro_local') AS same
),
l AS (SELECT id_paciente, ordem, sexo, bairro, raca_cor, escolaridade, religiao, renda_familiar, data_nascimento, altura, peso,
             pressao_sistolica, n_atendimentos_hospital, observacao, updated_at FROM cadastro_pai),
r AS (SELECT id_paciente, ordem, sexo, bairro, raca_cor, escolaridade, religiao, renda_familiar, data_nascimento, altura, peso,
             pressao_sistolica, n_atendimentos_hospital, observacao, updated_at FROM cadastro_local),
rows_same AS (
    SELECT NOT EXISTS (SELECT * FROM l EXCEPT ALL SELECT * FROM r) AND NOT EXISTS (SELECT * FROM r EXCEPT ALL SELECT * FROM l) AS same
)
SELECT cols.same AS mesmas_colunas, rows_same.same AS mesmas_linhas, cols.same AND rows_same.same AS iguais
FROM cols, rows_same
