WITH ${json_tables}
SELECT file_id, coleccion, status, count(is_repeat) AS n_documents, count(*) FILTER (NOT is_repeat) AS n_inserted,
    count(*) FILTER (is_repeat) AS n_rejected
FROM files LEFT JOIN arrivals USING (file_id, coleccion)
GROUP BY file_id, coleccion, status
