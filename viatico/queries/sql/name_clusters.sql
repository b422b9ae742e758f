WITH names AS (SELECT pais FROM (${name_counts}) UNION SELECT trim(pais, ${white_space}) FROM poblacion_costos)
SELECT * FROM (${clustered_names})
