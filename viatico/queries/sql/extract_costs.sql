WITH documents AS (SELECT *, false AS is_price FROM cost_docs)
SELECT coleccion, _id, pais, continente, region, capital, poblacion, ${cost_columns}
FROM (${cost_rows})
