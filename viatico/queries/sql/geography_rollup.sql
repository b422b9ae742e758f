SELECT CASE grouping(continente, region) WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'world' END AS grain,
    continente, region, count(*) AS num_paises, sum(poblacion) AS poblacion_total,
    avg(tasa_de_envejecimiento) AS tasa_envej_promedio, avg(precio_big_mac_usd) AS big_mac_promedio_usd,
    avg(${mid}) AS costo_diario_prom_usd, avg(${low}) AS costo_diario_min_prom_usd
FROM datos_integrados
GROUP BY ROLLUP (continente, region)
