SELECT *, n_costs * n_prices * n_ageing AS n_joined, n_joined > 1 AS blocks_load
FROM (${name_counts})
WHERE n_costs > 1 OR n_prices > 1 OR n_ageing > 1
