-- Over a relation `countries` with the warehouse's columns.
SELECT continente, count(*) AS num_paises,
    avg(tasa_de_envejecimiento) AS tasa_envej_promedio, avg(precio_big_mac_usd) AS big_mac_promedio_usd,
    avg(${mid}) AS costo_diario_prom_usd, avg(${low}) AS costo_diario_min_prom_usd
FROM countries
WHERE continente IS NOT NULL
GROUP BY continente
