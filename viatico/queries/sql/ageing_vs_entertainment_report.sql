SELECT pais, continente, region,
    round(tasa_de_envejecimiento::DECIMAL(38, 8), 2)::DOUBLE AS tasa_envej_pct,
    round(costo_bajo_entretenimiento::DECIMAL(38, 8), 2)::DOUBLE AS entret_bajo_usd,
    round(costo_promedio_entretenimiento::DECIMAL(38, 8), 2)::DOUBLE AS entret_prom_usd,
    round(costo_alto_entretenimiento::DECIMAL(38, 8), 2)::DOUBLE AS entret_alto_usd
FROM datos_integrados
WHERE tasa_de_envejecimiento IS NOT NULL
ORDER BY tasa_de_envejecimiento DESC, pais
LIMIT 12
