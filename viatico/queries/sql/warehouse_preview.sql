SELECT pais, continente, tasa_de_envejecimiento, precio_big_mac_usd
FROM datos_integrados
QUALIFY row_number() OVER (ORDER BY pais) <= 5
