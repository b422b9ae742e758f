SELECT pais, ${value_columns}
FROM (${extract_costs})
JOIN (${extract_prices}) USING (pais)
JOIN (SELECT nombre_pais AS pais, tasa_de_envejecimiento FROM (${extract_ageing})) USING (pais)
