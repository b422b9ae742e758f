SELECT pais, continente, region,
    round(${low}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_minimo_usd,
    round(${mid}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_promedio_usd,
    round(tasa_de_envejecimiento::DECIMAL(38, 8), 2)::DOUBLE AS tasa_envejecimiento_pct,
    round(precio_big_mac_usd::DECIMAL(38, 8), 2)::DOUBLE AS precio_big_mac_usd
FROM datos_integrados
WHERE ${low} IS NOT NULL
ORDER BY costo_diario_minimo_usd, pais
LIMIT 15
