-- The accepted cost documents of a relation `documents`, flattened, with their numbers still as text.
SELECT *,
    if(json_exists(j, '/continente'), j ->> '/continente', '') AS continente,
    CASE WHEN json_exists(j, '/región') THEN j ->> '/región'
        WHEN json_exists(j, '/region') THEN j ->> '/region' ELSE '' END AS region,
    if(json_exists(j, '/capital'), j ->> '/capital', '') AS capital,
    if(json_exists(j, '/población'), j ->> '/población', j ->> '/poblacion') AS poblacion,
    costs ->> '/hospedaje/precio_bajo_usd' AS costo_bajo_hospedaje,
    costs ->> '/hospedaje/precio_promedio_usd' AS costo_promedio_hospedaje,
    costs ->> '/hospedaje/precio_alto_usd' AS costo_alto_hospedaje,
    costs ->> '/comida/precio_bajo_usd' AS costo_bajo_comida,
    costs ->> '/comida/precio_promedio_usd' AS costo_promedio_comida,
    costs ->> '/comida/precio_alto_usd' AS costo_alto_comida,
    costs ->> '/transporte/precio_bajo_usd' AS costo_bajo_transporte,
    costs ->> '/transporte/precio_promedio_usd' AS costo_promedio_transporte,
    costs ->> '/transporte/precio_alto_usd' AS costo_alto_transporte,
    costs ->> '/entretenimiento/precio_bajo_usd' AS costo_bajo_entretenimiento,
    costs ->> '/entretenimiento/precio_promedio_usd' AS costo_promedio_entretenimiento,
    costs ->> '/entretenimiento/precio_alto_usd' AS costo_alto_entretenimiento
FROM (${judged_documents})
WHERE reason IS NULL AND NOT is_price
