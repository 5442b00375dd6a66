-- Raw category values and repaired multi-select elements outside the accepted vocabulary.
WITH scalar AS (
    SELECT unnest([
        {'coluna': 'religiao', 'valor': religiao},
        {'coluna': 'renda_familiar', 'valor': renda_familiar},
        {'coluna': 'situacao_profissional', 'valor': situacao_profissional},
        {'coluna': 'identidade_genero', 'valor': identidade_genero}
    ], recursive := true) FROM ficha_raw
),
esc AS (SELECT coluna, list({'s': sequencia, 'c': caractere} ORDER BY sequencia) AS m FROM mapa_escapes GROUP BY coluna),
lists AS (
    SELECT 'meios_comunicacao' AS coluna,
        replace(replace(replace(list_reduce([{'s': f.meios_comunicacao, 'c': NULL::VARCHAR}] || e.m,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '') AS v
    FROM ficha_raw f, esc e WHERE e.coluna = 'meios_comunicacao'
    UNION ALL
    SELECT 'em_caso_doenca_procura',
        replace(replace(replace(list_reduce([{'s': f.em_caso_doenca_procura, 'c': NULL::VARCHAR}] || e.m,
            lambda acc, x: {'s': replace(acc.s, x.s, x.c), 'c': NULL::VARCHAR}).s, '[', ''), ']', ''), '''', '')
    FROM ficha_raw f, esc e WHERE e.coluna = 'em_caso_doenca_procura'
),
elems AS (
    SELECT coluna, trim(unnest(string_split(v, ','))) AS valor FROM lists WHERE v IS NOT NULL
),
allv AS (
    SELECT coluna, valor FROM scalar
    UNION ALL SELECT coluna, valor FROM elems WHERE valor <> ''
)
SELECT coluna, valor, CAST(count(*) AS BIGINT) AS n FROM allv a
WHERE NOT EXISTS (SELECT 1 FROM dominio_valores d WHERE d.coluna = a.coluna AND d.valor = a.valor)
GROUP BY coluna, valor
