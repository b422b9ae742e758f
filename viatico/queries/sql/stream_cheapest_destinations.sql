WITH edits AS (FROM source_changes WHERE fuente = 'costos'),
budgets AS (
    SELECT pais, continente, region, round(${low}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_minimo_usd
    FROM (${winning_edits})
    WHERE NOT is_delete AND ${low} IS NOT NULL
)
SELECT row_number() OVER (ORDER BY costo_diario_minimo_usd, pais)::INTEGER AS place, * FROM budgets QUALIFY place <= 15
