WITH records AS (
    SELECT coleccion AS fuente, _id AS record_id, pais, 'costs' AS source
    FROM cost_docs LEFT JOIN (${extract_costs}) USING (coleccion, _id)
    UNION ALL SELECT 'big_mac', _id, pais, 'prices' FROM price_docs LEFT JOIN (${extract_prices}) USING (_id)
    UNION ALL SELECT 'envejecimiento', id_pais::VARCHAR, trim(nombre_pais, ${white_space}), 'ageing' FROM envejecimiento
)
SELECT fuente, record_id, pais,
    CASE WHEN pais IS NULL THEN 'skipped'
        WHEN pais = '' THEN 'blank_name'
        WHEN least(n_costs, n_prices, n_ageing) = 0 THEN 'unmatched'
        WHEN greatest(n_costs, n_prices, n_ageing) > 1 THEN 'blocks_load'
        ELSE 'integrated' END AS outcome,
    CASE WHEN outcome IN ('skipped', 'blank_name') THEN 0
        WHEN source = 'costs' THEN n_prices * n_ageing
        WHEN source = 'prices' THEN n_costs * n_ageing
        ELSE n_costs * n_prices END AS n_joined
FROM records LEFT JOIN (${name_counts}) USING (pais)
