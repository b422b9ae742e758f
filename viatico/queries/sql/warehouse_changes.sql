WITH incoming AS (
    SELECT pais, count(*) AS n, any_value(to_json(struct_pack(${value_columns}))) AS new_row
    FROM (${integrate_sources})
    GROUP BY pais
),
compared AS (
    SELECT *, list_filter(json_keys(new_row), lambda name: (new_row ->> name) IS DISTINCT FROM (old_row ->> name)) AS names
    FROM incoming
    FULL JOIN (SELECT pais, to_json(struct_pack(${value_columns})) AS old_row FROM datos_integrados) USING (pais)
)
SELECT pais,
    CASE WHEN n > 1 THEN 'repeated' WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed'
        WHEN len(names) > 0 THEN 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN list_aggregate(names, 'string_agg', ',') END AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
