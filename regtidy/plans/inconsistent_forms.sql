WITH checked AS (
    SELECT id_paciente, tipo, updated_at, list_filter([
        CASE WHEN data_nascimento > updated_at::DATE THEN 'nascimento_futuro' END,
        CASE WHEN data_atualizacao_cadastro < data_cadastro THEN 'atualizacao_antes_do_cadastro' END,
        CASE WHEN pressao_sistolica < pressao_diastolica AND NOT isnan(pressao_diastolica) THEN 'pressao_invertida' END,
        CASE WHEN altura <= 0 THEN 'altura_invalida' END,
        CASE WHEN altura > 0 AND altura < 3 THEN 'altura_em_metros' END,
        CASE WHEN peso <= 0 THEN 'peso_invalido' END,
        CASE WHEN identidade_genero IN ('Heterossexual', 'Homossexual (gay/lésbica)', 'Bissexual') THEN 'orientacao_no_genero' END
    ], lambda p: p IS NOT NULL) AS problemas
    FROM ficha_raw
)
SELECT * FROM checked WHERE len(problemas) > 0
