WITH parts AS (
    SELECT 'price_vs_lodging_report' AS analysis, row_number() OVER () AS row_no, to_json(part) AS cells
    FROM (${price_vs_lodging_report}) part
    UNION ALL SELECT 'ageing_vs_entertainment_report', row_number() OVER (), to_json(part)
    FROM (${ageing_vs_entertainment_report}) part
    UNION ALL SELECT 'cheapest_destinations_report', row_number() OVER (), to_json(part)
    FROM (${cheapest_destinations_report}) part
    UNION ALL SELECT 'continent_summary_report', row_number() OVER (), to_json(part)
    FROM (${continent_summary_report}) part
)
SELECT analysis, row_no::INTEGER AS row_no, coalesce(cells ->> 'pais', cells ->> 'continente') AS subject, measure,
    (cells ->> measure)::DOUBLE AS amount
FROM (SELECT *, unnest(json_keys(cells)) AS measure FROM parts)
WHERE measure NOT IN ('pais', 'continente', 'region')
