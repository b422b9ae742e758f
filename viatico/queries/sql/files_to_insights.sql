WITH ${json_tables},
stored AS (
    SELECT coleccion, given_id AS _id, doc::VARCHAR AS doc FROM arrivals WHERE NOT is_repeat
    UNION ALL
    SELECT coleccion, _id, doc FROM (${stored_documents}) ANTI JOIN arrivals USING (coleccion)
),
loaded_ageing AS (${load_ageing_csv}),
integrated AS (
    WITH envejecimiento AS (FROM loaded_ageing),
    cost_docs AS (FROM stored WHERE coleccion IN ('europa', 'africa', 'america', 'asia')),
    price_docs AS (FROM stored WHERE coleccion = 'big_mac')
    ${integrate_sources}
),
countries AS (FROM integrated WHERE (SELECT count(*) = count(DISTINCT pais) FROM integrated))
${rounded_continent_means}
