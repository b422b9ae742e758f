SELECT * FROM (${latest_edits}) WHERE pais <> ''
