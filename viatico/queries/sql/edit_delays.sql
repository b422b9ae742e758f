WITH edits AS (
    SELECT DISTINCT change_id, fuente, (floor(epoch(received_at)) - floor(epoch(changed_at)))::BIGINT AS delay
    FROM source_changes
),
sorted AS (SELECT fuente, count(*) AS n_changes, list(delay ORDER BY delay) AS delays FROM edits GROUP BY fuente)
SELECT fuente, n_changes,
    delays[ceil(n_changes * 50 / 100)::BIGINT] AS p50_seconds,
    delays[ceil(n_changes * 90 / 100)::BIGINT] AS p90_seconds,
    delays[ceil(n_changes * 99 / 100)::BIGINT] AS p99_seconds,
    delays[n_changes] AS p100_seconds
FROM sorted
