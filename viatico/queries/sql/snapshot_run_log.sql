WITH ${snapshot_extracts}
SELECT * FROM run_log
