WITH ${csv_tables},
${csv_verdicts}
SELECT file_id, tabla, status, CASE WHEN status <> 'unknown_table' THEN n END AS n_records,
    if(status = 'loaded', n, 0) AS n_loaded
FROM verdicts
