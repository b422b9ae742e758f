SELECT coleccion, costs._id AS cost_id, prices._id AS price_id, pais, continente, costo_promedio_hospedaje,
    ${mid} AS costo_diario_promedio, precio_big_mac_usd
FROM (${extract_costs}) costs
JOIN (${extract_prices}) prices USING (pais)
