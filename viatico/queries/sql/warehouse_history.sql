WITH ${snapshot_extracts},
timeline AS (SELECT *, row_number() OVER (ORDER BY taken_at, snapshot_id) AS step FROM run_log WHERE status = 'ok'),
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY pais, ${value_columns} ORDER BY step) AS run
    FROM integrated JOIN timeline USING (snapshot_id)
),
versions AS (
    SELECT pais, ${value_columns}, min(step) AS first_step, max(step) AS last_step
    FROM runs
    GROUP BY pais, ${value_columns}, run
)
SELECT pais, ${value_columns}, opening.snapshot_id AS first_snapshot_id, opening.taken_at AS valid_from,
    closing.taken_at AS valid_to
FROM versions
JOIN timeline opening ON opening.step = first_step
LEFT JOIN timeline closing ON closing.step = last_step + 1
