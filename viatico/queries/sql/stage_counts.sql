WITH names AS (${name_counts}),
stages AS (
    SELECT 'ageing' AS stage, sum(n_ageing) AS n FROM names
    UNION ALL SELECT 'costs', sum(n_costs) FROM names
    UNION ALL SELECT 'prices', sum(n_prices) FROM names
    UNION ALL SELECT 'costs_prices', count(*) FROM (${join_costs_prices})
    UNION ALL SELECT 'integrated', count(*) FROM (${integrate_sources})
)
SELECT stage, coalesce(n, 0)::BIGINT AS n_rows FROM stages
