SELECT pais, continente,
    round(tasa_de_envejecimiento::DECIMAL(38, 8), 2)::DOUBLE AS tasa_envejecimiento_pct,
    round(costo_promedio_entretenimiento::DECIMAL(38, 8), 2)::DOUBLE AS costo_prom_entretenimiento_usd,
    round(costo_bajo_entretenimiento::DECIMAL(38, 8), 2)::DOUBLE AS costo_bajo_entretenimiento_usd,
    round((poblacion / 1e6)::DECIMAL(38, 8), 2)::DOUBLE AS poblacion_millones
FROM datos_integrados
WHERE tasa_de_envejecimiento IS NOT NULL
ORDER BY tasa_de_envejecimiento DESC, pais
LIMIT 15
