WITH edits AS (
    SELECT DISTINCT change_id, fuente, is_delete, received_at, nullif(trim(pais, ${white_space}), '') AS country,
        to_timestamp(floor(epoch_us(changed_at) / 1800e6) * 1800) AS window_start
    FROM source_changes
)
SELECT window_start, fuente, count(*) AS n_changes, count(*) FILTER (is_delete) AS n_deletes,
    count(DISTINCT country) AS n_countries,
    count(*) FILTER (epoch_us(received_at) - epoch_us(window_start) >= 1800e6) AS n_missed
FROM edits
GROUP BY window_start, fuente
