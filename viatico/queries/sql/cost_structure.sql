WITH complete AS (
    FROM (${cost_amounts}) WHERE continente IS NOT NULL QUALIFY count(*) OVER (PARTITION BY pais, tier) = 4
)
SELECT continente, tier, category, count(*) AS num_paises, avg(amount) AS mean_usd, median(amount) AS median_usd,
    avg(amount) / nullif(sum(avg(amount)) OVER (PARTITION BY continente, tier), 0) AS budget_share
FROM complete
GROUP BY continente, tier, category
