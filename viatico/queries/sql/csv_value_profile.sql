WITH ${csv_tables},
targets AS (
    SELECT 'envejecimiento' AS tabla, column_name, column_type FROM (DESCRIBE envejecimiento)
    UNION ALL SELECT 'poblacion_costos', column_name, column_type FROM (DESCRIBE poblacion_costos)
),
sizes AS (SELECT tabla, sum(len(records))::BIGINT AS n FROM readable GROUP BY tabla)
SELECT tabla, column_name, coalesce(any_value(n), 0) AS n_records, n_records - count(file_id) AS n_absent,
    count(file_id) - count(cell) AS n_missing,
    count(cell) FILTER (column_type = 'DOUBLE' AND as_double IS NULL OR column_type = 'BIGINT' AND as_long IS NULL)
        AS n_unfit
FROM targets LEFT JOIN sizes USING (tabla) LEFT JOIN cells USING (tabla, column_name)
GROUP BY tabla, column_name
