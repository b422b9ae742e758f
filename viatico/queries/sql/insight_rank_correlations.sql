WITH ranked AS (
    SELECT pair,
        rank() OVER (PARTITION BY pair ORDER BY x) + (count(*) OVER (PARTITION BY pair, x) - 1) / 2 AS rank_x,
        rank() OVER (PARTITION BY pair ORDER BY y) + (count(*) OVER (PARTITION BY pair, y) - 1) / 2 AS rank_y
    FROM (${measure_pairs})
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT pair, count(rank_x) AS n_countries,
    CASE WHEN count(DISTINCT rank_x) > 1 AND count(DISTINCT rank_y) > 1 THEN corr(rank_x, rank_y) END AS rank_correlation
FROM unnest(['price_lodging', 'ageing_entertainment', 'ageing_minimum_cost']) AS pairs (pair)
LEFT JOIN ranked USING (pair)
GROUP BY pair
