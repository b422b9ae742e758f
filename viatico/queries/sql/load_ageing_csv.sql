WITH ${csv_tables},
${csv_verdicts},
records AS (
    SELECT file_id, record_no,
        max(as_long) FILTER (column_name = 'id_pais') AS given_id,
        max(cell) FILTER (column_name = 'nombre_pais') AS nombre_pais,
        max(cell) FILTER (column_name = 'capital') AS capital,
        max(cell) FILTER (column_name = 'continente') AS continente,
        max(cell) FILTER (column_name = 'region') AS region,
        max(as_double) FILTER (column_name = 'poblacion') AS poblacion,
        max(as_double) FILTER (column_name = 'tasa_de_envejecimiento') AS tasa_de_envejecimiento
    FROM loaded_cells
    WHERE tabla = 'envejecimiento'
    GROUP BY file_id, record_no
)
SELECT coalesce(given_id,
        coalesce(max(given_id) OVER (), 0) + row_number() OVER (PARTITION BY given_id ORDER BY file_id, record_no)) AS id_pais,
    * EXCLUDE (file_id, record_no, given_id)
FROM records
