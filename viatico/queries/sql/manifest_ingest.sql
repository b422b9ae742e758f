WITH ${json_tables},
stored AS (
    SELECT coleccion, file_id, doc_no AS pos, given_id AS _id, doc::VARCHAR AS j FROM arrivals WHERE NOT is_repeat
    UNION ALL
    SELECT coleccion, NULL, pos, _id, j FROM (${object_documents}) ANTI JOIN arrivals USING (coleccion)
),
collections AS (
    SELECT coleccion, count(*) AS n, json_keys(first(j ORDER BY file_id, pos, _id)) AS names FROM stored GROUP BY ALL
)
SELECT coleccion, coalesce(n_files, 0) AS n_files, coalesce(n_skipped_files, 0) AS n_skipped_files,
    coalesce(n, 0) AS n_stored, coalesce(n_rejected, 0) AS n_rejected,
    if(delivered.n_stored > 0, 'replaced', 'kept') AS status,
    array_to_string(list_filter(names, lambda name: name <> '_id'), ',') AS first_fields
FROM (${stream_json_ingest}) delivered FULL JOIN collections USING (coleccion)
