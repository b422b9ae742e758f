WITH edits AS (
    SELECT trim(pais, ${white_space}) AS country, make_timestamp(epoch_us(changed_at))::DATE AS edit_date,
        changed_at, change_id, CASE WHEN NOT is_delete THEN precio_big_mac_usd END AS price
    FROM source_changes
    WHERE fuente = 'big_mac'
),
country_days AS (
    SELECT pais, continente, precio_big_mac_usd, unnest((SELECT list(DISTINCT edit_date) FROM edits)) AS price_date
    FROM datos_integrados
    WHERE continente IS NOT NULL
),
daily AS (
    SELECT price_date, continente, if(country IS NULL, precio_big_mac_usd, price) AS carried
    FROM country_days LEFT JOIN edits ON country = pais AND edit_date <= price_date
    QUALIFY row_number() OVER (PARTITION BY pais, price_date ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT price_date, continente, count(carried) AS n_priced, avg(carried) AS mean_price_usd
FROM daily
GROUP BY price_date, continente
