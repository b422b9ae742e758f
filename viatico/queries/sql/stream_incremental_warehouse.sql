WITH edits AS (FROM source_changes)
SELECT * FROM (${edited_warehouse})
