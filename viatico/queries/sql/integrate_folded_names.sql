WITH costs AS (
    SELECT *, ${folded_name} AS folded FROM (${extract_costs}) QUALIFY count(*) OVER (PARTITION BY folded) = 1
),
prices AS (
    SELECT pais AS price_name, precio_big_mac_usd, ${folded_name} AS folded FROM (${extract_prices})
    QUALIFY count(*) OVER (PARTITION BY folded) = 1
),
rates AS (
    SELECT nombre_pais, tasa_de_envejecimiento, ${folded_name} AS folded
    FROM (SELECT *, nombre_pais AS pais FROM (${extract_ageing}))
    QUALIFY count(*) OVER (PARTITION BY folded) = 1
)
SELECT pais, ${value_columns}, pais <> price_name OR pais <> nombre_pais AS recovered
FROM costs JOIN prices USING (folded) JOIN rates USING (folded)
WHERE folded <> ''
