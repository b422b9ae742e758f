WITH fields AS (
    SELECT coleccion, unnest(json_keys(j)) AS field_name,
        row_number() OVER (PARTITION BY coleccion ORDER BY pos, _id) = 1 AS is_first
    FROM (${object_documents})
)
SELECT coleccion, field_name, count(*) AS n_documents, bool_or(is_first) AS in_first
FROM fields
WHERE field_name <> '_id'
GROUP BY coleccion, field_name
