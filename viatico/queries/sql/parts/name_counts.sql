SELECT pais, count(*) FILTER (source = 'costs') AS n_costs, count(*) FILTER (source = 'prices') AS n_prices,
    count(*) FILTER (source = 'ageing') AS n_ageing
FROM (
    SELECT 'costs' AS source, pais FROM (${extract_costs})
    UNION ALL SELECT 'prices', pais FROM (${extract_prices})
    UNION ALL SELECT 'ageing', nombre_pais FROM (${extract_ageing})
)
GROUP BY pais
