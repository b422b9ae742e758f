WITH sorted AS (
    SELECT list(precio_big_mac_usd ORDER BY precio_big_mac_usd) AS prices
    FROM datos_integrados
    WHERE precio_big_mac_usd IS NOT NULL
),
quartiles AS (SELECT list_transform([1, 2, 3], lambda q: prices[ceil(len(prices) * q / 4)::BIGINT]) AS cuts FROM sorted)
SELECT (1 + len(list_filter(cuts, lambda cut: cut < precio_big_mac_usd)))::INTEGER AS segment, count(*) AS num_paises,
    min(precio_big_mac_usd) AS precio_min_usd, max(precio_big_mac_usd) AS precio_max_usd,
    avg(${low}) AS costo_diario_min_prom_usd, avg(${mid}) AS costo_diario_prom_usd
FROM (SELECT *, (SELECT cuts FROM quartiles) AS cuts FROM datos_integrados)
WHERE precio_big_mac_usd IS NOT NULL
GROUP BY segment
