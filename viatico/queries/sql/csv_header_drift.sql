WITH ${csv_tables},
targets AS (
    SELECT 'envejecimiento' AS tabla, list(column_name) AS declared FROM (DESCRIBE envejecimiento)
    UNION ALL SELECT 'poblacion_costos', list(column_name) FROM (DESCRIBE poblacion_costos)
)
SELECT tabla,
    array_to_string(list_filter(declared, lambda name: name NOT IN header), ',') AS absent_columns,
    array_to_string(list_sort(list_filter(header, lambda name: name NOT IN declared)), ',') AS unknown_columns,
    count(*) AS n_files, sum(len(records))::BIGINT AS n_records, min(file_id) AS first_file_id
FROM readable JOIN targets USING (tabla)
GROUP BY ALL
