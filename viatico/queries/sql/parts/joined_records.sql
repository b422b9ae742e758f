-- Over a relation `records` with one row per source and country.
SELECT pais, ${value_columns}
FROM (SELECT * EXCLUDE (precio_big_mac_usd, tasa_de_envejecimiento) FROM records WHERE fuente = 'costos')
JOIN (SELECT pais, precio_big_mac_usd FROM records WHERE fuente = 'big_mac') USING (pais)
JOIN (SELECT pais, tasa_de_envejecimiento FROM records WHERE fuente = 'envejecimiento') USING (pais)
