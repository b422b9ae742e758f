WITH ${snapshot_extracts},
newest AS (FROM run_log WHERE status = 'ok' ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1)
SELECT pais, ${value_columns}, strftime(make_timestamp(epoch_us(taken_at)), '%Y-%m-%d %H:%M:%S') AS ultima_actualizacion
FROM integrated JOIN newest USING (snapshot_id)
