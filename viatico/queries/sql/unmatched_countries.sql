SELECT pais, n_costs > 0 AS in_costs, n_prices > 0 AS in_prices, n_ageing > 0 AS in_ageing
FROM (${name_counts})
WHERE pais <> '' AND NOT (in_costs AND in_prices AND in_ageing)
