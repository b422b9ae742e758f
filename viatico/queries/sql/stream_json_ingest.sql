SELECT coleccion, count(*) AS n_files, count(*) FILTER (n_documents = 0) AS n_skipped_files,
    sum(n_inserted)::BIGINT AS n_stored, sum(n_rejected)::BIGINT AS n_rejected
FROM (${json_load_report})
GROUP BY coleccion
