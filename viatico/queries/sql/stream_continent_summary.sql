WITH edits AS (FROM source_changes),
records AS (FROM (${winning_edits}) WHERE NOT is_delete),
countries AS (${joined_records})
${continent_means}
