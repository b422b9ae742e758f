SELECT continente, 'price_lodging' AS pair, precio_big_mac_usd AS x, costo_promedio_hospedaje AS y FROM datos_integrados
UNION ALL
SELECT continente, 'ageing_entertainment', tasa_de_envejecimiento, costo_promedio_entretenimiento FROM datos_integrados
UNION ALL
SELECT continente, 'ageing_minimum_cost', tasa_de_envejecimiento, round(${low}, 8) FROM datos_integrados
