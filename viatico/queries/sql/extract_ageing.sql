SELECT trim(nombre_pais, ${white_space}) AS nombre_pais, continente, region, capital, poblacion, tasa_de_envejecimiento
FROM envejecimiento
WHERE nombre_pais IS NOT NULL
