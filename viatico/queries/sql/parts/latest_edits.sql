-- Over a relation `edits` with the columns of source_changes.
SELECT * EXCLUDE (costos),
    costos.hospedaje.precio_bajo_usd AS costo_bajo_hospedaje,
    costos.hospedaje.precio_promedio_usd AS costo_promedio_hospedaje,
    costos.hospedaje.precio_alto_usd AS costo_alto_hospedaje,
    costos.comida.precio_bajo_usd AS costo_bajo_comida,
    costos.comida.precio_promedio_usd AS costo_promedio_comida,
    costos.comida.precio_alto_usd AS costo_alto_comida,
    costos.transporte.precio_bajo_usd AS costo_bajo_transporte,
    costos.transporte.precio_promedio_usd AS costo_promedio_transporte,
    costos.transporte.precio_alto_usd AS costo_alto_transporte,
    costos.entretenimiento.precio_bajo_usd AS costo_bajo_entretenimiento,
    costos.entretenimiento.precio_promedio_usd AS costo_promedio_entretenimiento,
    costos.entretenimiento.precio_alto_usd AS costo_alto_entretenimiento
FROM (SELECT * REPLACE (trim(pais, ${white_space}) AS pais) FROM edits)
WHERE pais IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fuente, pais ORDER BY changed_at DESC, change_id DESC) = 1
