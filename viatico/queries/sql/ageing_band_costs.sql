SELECT continente, floor(tasa_de_envejecimiento / 5) * 5 AS band_from, count(*) AS num_paises,
    count(*) / sum(count(*)) OVER (PARTITION BY continente) AS continent_share,
    avg(${low}) AS costo_diario_min_prom_usd, avg(costo_promedio_entretenimiento) AS entret_prom_usd
FROM datos_integrados
WHERE continente IS NOT NULL AND tasa_de_envejecimiento IS NOT NULL
GROUP BY continente, band_from
