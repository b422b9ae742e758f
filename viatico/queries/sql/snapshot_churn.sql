WITH ${snapshot_extracts},
timeline AS (
    SELECT snapshot_id, taken_at, lead(snapshot_id) OVER (ORDER BY taken_at, snapshot_id) AS next_id
    FROM run_log
    WHERE status = 'ok'
),
states AS (
    SELECT snapshot_id, next_id, pais, to_json(struct_pack(${value_columns}))::VARCHAR AS state
    FROM integrated JOIN timeline USING (snapshot_id)
)
SELECT snapshot_id, taken_at, count(*) FILTER (earlier IS NULL) AS n_added,
    count(*) FILTER (state <> earlier) AS n_changed, count(*) FILTER (state = earlier) AS n_unchanged,
    count(*) FILTER (state IS NULL) AS n_removed
FROM states
FULL JOIN (SELECT next_id AS snapshot_id, pais, state AS earlier FROM states) USING (snapshot_id, pais)
JOIN timeline USING (snapshot_id)
GROUP BY snapshot_id, taken_at
