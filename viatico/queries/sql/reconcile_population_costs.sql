WITH medians AS (
    SELECT trim(pais, ${white_space}) AS pais, measure, count(*) AS n_values, median(amount::DOUBLE) AS median_usd
    FROM poblacion_costos UNPIVOT (amount FOR measure IN (COLUMNS('costo_.*')))
    GROUP BY ALL
)
SELECT pais, measure, n_values, median_usd, amount AS warehouse_usd, amount - median_usd AS gap_usd
FROM medians
SEMI JOIN datos_integrados USING (pais)
LEFT JOIN (${cost_amounts}) USING (pais, measure)
