SELECT pais, continente,
    round(precio_big_mac_usd::DECIMAL(38, 8), 2)::DOUBLE AS precio_big_mac_usd,
    round(costo_promedio_hospedaje::DECIMAL(38, 8), 2)::DOUBLE AS costo_promedio_hospedaje_usd,
    round(costo_promedio_comida::DECIMAL(38, 8), 2)::DOUBLE AS costo_promedio_comida_usd,
    round(${mid}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_promedio_usd
FROM datos_integrados
WHERE precio_big_mac_usd IS NOT NULL AND costo_promedio_hospedaje IS NOT NULL
ORDER BY 3 DESC, pais
LIMIT 15
