SELECT delivery, target, file_id, min(file_id) OVER (PARTITION BY delivery, target, file_text) AS first_file_id
FROM (
    SELECT 'csv_files' AS delivery, tabla AS target, file_id, file_text FROM csv_files
    UNION ALL
    SELECT 'json_files', coleccion, file_id, file_text FROM json_files
)
WHERE file_text <> ''
QUALIFY file_id > first_file_id
