WITH RECURSIVE members AS (
    SELECT coleccion, is_price, _id, NULL::VARCHAR AS field_path, j::JSON AS content
    FROM (${object_documents})
    UNION ALL
    SELECT coleccion, is_price, _id, concat_ws('.', field_path, unnest(json_keys(content))),
        unnest(json_extract(content, '$.*'))
    FROM members
    WHERE json_type(content) = 'OBJECT'
)
SELECT coleccion, field_path,
    CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(content), 'null')) END AS json_type,
    count(DISTINCT (is_price, _id)) AS n_documents
FROM members
WHERE field_path IS NOT NULL
GROUP BY ALL
