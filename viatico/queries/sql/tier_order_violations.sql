SELECT pais, category,
    max(amount) FILTER (tier = 'bajo') AS bajo,
    max(amount) FILTER (tier = 'promedio') AS promedio,
    max(amount) FILTER (tier = 'alto') AS alto,
    CASE WHEN min(amount) < 0 THEN 'negative'
        WHEN bajo > promedio OR promedio > alto OR bajo > alto THEN 'out_of_order' END AS problem
FROM (${cost_amounts})
GROUP BY pais, category
HAVING problem IS NOT NULL
