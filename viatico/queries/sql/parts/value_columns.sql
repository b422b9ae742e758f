continente, region, capital, poblacion, tasa_de_envejecimiento, ${cost_columns}, precio_big_mac_usd
