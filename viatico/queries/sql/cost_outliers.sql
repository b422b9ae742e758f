WITH amounts AS (FROM (${cost_amounts}) WHERE region <> ''),
quartiles AS (
    SELECT region, measure,
        list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(amount ORDER BY amount)[ceil(count(*) * 3 / 4)::BIGINT] AS q3
    FROM amounts
    GROUP BY region, measure
    HAVING count(*) >= 8
)
SELECT pais, region, measure, amount, q1, q3
FROM amounts JOIN quartiles USING (region, measure)
WHERE round(amount, 8) NOT BETWEEN round(q1 - 3 * (q3 - q1), 8) AND round(q3 + 3 * (q3 - q1), 8)
