SELECT pais, continente,
    round(precio_big_mac_usd::DECIMAL(38, 8), 2)::DOUBLE AS big_mac_usd,
    round(costo_promedio_hospedaje::DECIMAL(38, 8), 2)::DOUBLE AS hospedaje_prom_usd,
    round(costo_promedio_comida::DECIMAL(38, 8), 2)::DOUBLE AS comida_prom_usd,
    round(${mid}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_total_usd
FROM datos_integrados
WHERE big_mac_usd IS NOT NULL AND hospedaje_prom_usd IS NOT NULL
ORDER BY precio_big_mac_usd DESC, pais
LIMIT 12
