WITH edits AS (
    SELECT trim(pais, ${white_space}) AS country, changed_at, is_delete,
        CASE WHEN NOT is_delete THEN precio_big_mac_usd END AS price
    FROM source_changes
    WHERE fuente = 'big_mac' AND country <> ''
    QUALIFY row_number() OVER (PARTITION BY country, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    FROM edits
    WINDOW history AS (PARTITION BY country ORDER BY changed_at)
    QUALIFY is_delete IS DISTINCT FROM lag(is_delete) OVER history OR price IS DISTINCT FROM lag(price) OVER history
)
SELECT country AS pais, price AS precio_big_mac_usd, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY country ORDER BY changed_at) AS valid_to
FROM turns
QUALIFY NOT is_delete
