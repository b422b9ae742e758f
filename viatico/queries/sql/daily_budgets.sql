SELECT pais, continente, region,
    round((poblacion / 1e6)::DECIMAL(38, 8), 2)::DOUBLE AS poblacion_millones,
    round(${low}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_bajo_usd,
    round(${mid}::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_promedio_usd,
    round((costo_alto_hospedaje + costo_alto_comida + costo_alto_transporte + costo_alto_entretenimiento)
        ::DECIMAL(38, 8), 2)::DOUBLE AS costo_diario_alto_usd
FROM datos_integrados
