SELECT continente, pair, count(x + y) AS n_countries,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y) END AS correlation
FROM (${measure_pairs})
WHERE continente IS NOT NULL
GROUP BY continente, pair
