WITH budgets AS (
    SELECT region, tier, pais, round(sum(amount)::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_usd
    FROM (${cost_amounts})
    WHERE region IS NOT NULL
    GROUP BY region, tier, pais
    HAVING count(*) = 4
)
SELECT region, tier, row_number() OVER (PARTITION BY region, tier ORDER BY costo_diario_usd, pais)::INTEGER AS place,
    pais, costo_diario_usd
FROM budgets
QUALIFY place <= 3
