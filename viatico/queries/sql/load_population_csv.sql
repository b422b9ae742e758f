WITH ${csv_tables},
${csv_verdicts}
SELECT max(cell) FILTER (column_name = '_id') AS _id,
    max(cell) FILTER (column_name = 'continente') AS continente,
    max(cell) FILTER (column_name = 'pais') AS pais,
    max(as_double) FILTER (column_name = 'poblacion') AS poblacion,
    max(as_long) FILTER (column_name = 'costo_bajo_hospedaje') AS costo_bajo_hospedaje,
    max(as_long) FILTER (column_name = 'costo_promedio_comida') AS costo_promedio_comida,
    max(as_long) FILTER (column_name = 'costo_bajo_transporte') AS costo_bajo_transporte,
    max(as_long) FILTER (column_name = 'costo_promedio_entretenimiento') AS costo_promedio_entretenimiento
FROM loaded_cells
WHERE tabla = 'poblacion_costos'
GROUP BY file_id, record_no
