-- The sources with a relation `edits` applied, integrated.
WITH winners AS (${winning_edits}),
standing AS (${standing_records}),
records AS (
    FROM (FROM standing ANTI JOIN winners USING (fuente, pais) UNION ALL BY NAME FROM winners WHERE NOT is_delete)
    QUALIFY count(*) OVER (PARTITION BY fuente, pais) = 1
)
${joined_records}
