-- Common table expressions: every JSON file's status, and the documents of those that load.
roots AS (SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS j FROM json_files),
files AS (
    SELECT file_id, coleccion,
        list_filter(json_extract(j, '$.*'), lambda member: json_type(member) = 'ARRAY')[1] AS first_list,
        CASE json_type(j)
            WHEN 'ARRAY' THEN json_extract(j, '$[*]')
            WHEN 'OBJECT' THEN coalesce(json_extract(first_list, '$[*]'), [j])
        END AS elements,
        CASE WHEN file_text IS NULL THEN 'missing'
            WHEN j IS NULL THEN 'invalid'
            WHEN coalesce(len(elements), 0) = 0 THEN 'empty'
            WHEN len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) < len(elements)
                THEN 'not_documents'
            ELSE 'loaded' END AS status
    FROM roots
),
arrivals AS (
    SELECT *, doc ->> '/_id' AS given_id,
        given_id IS NOT NULL AND row_number() OVER (PARTITION BY coleccion, given_id ORDER BY file_id, doc_no) > 1
            AS is_repeat
    FROM (
        SELECT file_id, coleccion, unnest(elements) AS doc, generate_subscripts(elements, 1) AS doc_no
        FROM files
        WHERE status = 'loaded'
    )
)
