WITH ${csv_tables}
SELECT tabla, if(tabla = 'envejecimiento', as_long::VARCHAR, cell) AS repeated_key, count(*) AS n_rows
FROM cells
WHERE (tabla, column_name) IN (('envejecimiento', 'id_pais'), ('poblacion_costos', '_id')) AND repeated_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
