WITH cells AS (
    UNPIVOT (
        SELECT altura, peso, pressao_sistolica, pressao_diastolica,
               n_atendimentos_atencao_primaria::DOUBLE AS n_atendimentos_atencao_primaria,
               n_atendimentos_hospital::DOUBLE AS n_atendimentos_hospital
        FROM ficha_raw
    ) ON COLUMNS(*) INTO NAME coluna VALUE valor
), present AS (
    SELECT * FROM cells WHERE NOT isnan(valor)
)
SELECT coluna, count(*) AS n, (SELECT count(*) FROM ficha_raw) - count(*) AS n_ausentes,
       avg(valor) AS media, stddev_samp(valor) AS desvio, min(valor) AS minimo,
       quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS mediana, quantile_cont(valor, 0.75) AS q3,
       max(valor) AS maximo
FROM present
GROUP BY coluna
