SELECT continente, count(*) AS num_paises, sum(poblacion) / 1e6 AS poblacion_millones,
    sum(tasa_de_envejecimiento * poblacion) / sum(poblacion) FILTER (tasa_de_envejecimiento IS NOT NULL)
        AS tasa_envej_ponderada,
    sum(precio_big_mac_usd * poblacion) / sum(poblacion) FILTER (precio_big_mac_usd IS NOT NULL)
        AS big_mac_ponderado_usd,
    sum(${mid} * poblacion) / sum(poblacion) FILTER (${mid} IS NOT NULL) AS costo_diario_ponderado_usd
FROM datos_integrados
WHERE continente IS NOT NULL AND poblacion > 0
GROUP BY continente
