-- Common table expressions that follow those of csv_tables.
clashes AS (
    SELECT file_id, if(tabla = 'envejecimiento', as_long::VARCHAR, cell) AS key_value
    FROM cells
    WHERE column_name = if(tabla = 'envejecimiento', 'id_pais', '_id') AND key_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tabla, key_value ORDER BY file_id, record_no) > 1
),
verdicts AS (
    SELECT file_id, tabla, len(records) AS n,
        CASE WHEN tabla NOT IN ('envejecimiento', 'poblacion_costos') THEN 'unknown_table'
            WHEN header IS NULL THEN 'unreadable'
            WHEN tabla = 'envejecimiento' AND NOT list_has_all(header,
                ['id_pais', 'nombre_pais', 'capital', 'continente', 'region', 'poblacion', 'tasa_de_envejecimiento'])
                THEN 'missing_column'
            WHEN file_id IN (SELECT file_id FROM clashes) THEN 'repeated_key'
            ELSE 'loaded' END AS status
    FROM csv_files LEFT JOIN readable USING (file_id, tabla)
),
loaded_cells AS (FROM cells WHERE file_id IN (SELECT file_id FROM verdicts WHERE status = 'loaded'))
