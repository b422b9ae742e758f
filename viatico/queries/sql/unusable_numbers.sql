WITH documents AS (${stored_documents})
SELECT *
FROM (
    SELECT coleccion, _id, pais, column_name, found
    FROM (${cost_texts}) UNPIVOT (found FOR column_name IN (poblacion, ${cost_columns}))
    UNION ALL
    SELECT coleccion, _id, pais, 'precio_big_mac_usd', j ->> '/precio_big_mac_usd' FROM (${price_rows})
)
WHERE NOT regexp_full_match(found, ${decimal_literal})
