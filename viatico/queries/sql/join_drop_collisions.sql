SELECT _id, pais, costo_bajo_hospedaje, costo_promedio_comida, costo_bajo_transporte, costo_promedio_entretenimiento,
    id_pais, capital, region, tasa_de_envejecimiento
FROM (SELECT * REPLACE (trim(pais, ${white_space}) AS pais) FROM poblacion_costos)
JOIN envejecimiento ON pais = trim(nombre_pais, ${white_space})
WHERE pais <> ''
