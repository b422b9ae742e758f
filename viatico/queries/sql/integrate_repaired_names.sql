WITH names AS (${unmatched_countries}),
extracted AS (${standing_records}),
keyed AS (
    SELECT *, coalesce(cluster_name, pais) AS join_key FROM extracted LEFT JOIN (${clustered_names}) ON spelling = pais
    QUALIFY count(*) OVER (PARTITION BY fuente, join_key) = 1
),
records AS (SELECT * REPLACE (join_key AS pais) FROM keyed)
SELECT joined.* REPLACE (keyed.pais AS pais), cluster_name IS NOT NULL AS recovered
FROM (${joined_records}) joined JOIN keyed ON join_key = joined.pais AND fuente = 'costos'
