WITH edits AS (FROM source_changes WHERE epoch_us(received_at) <= epoch_us(TIMESTAMP '2026-03-08 00:00:00'))
SELECT * FROM (${edited_warehouse})
