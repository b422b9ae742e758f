SELECT 'costos' AS fuente, * FROM (${extract_costs})
UNION ALL BY NAME
SELECT 'big_mac' AS fuente, * FROM (${extract_prices})
UNION ALL BY NAME
SELECT 'envejecimiento' AS fuente, nombre_pais AS pais, tasa_de_envejecimiento FROM (${extract_ageing})
