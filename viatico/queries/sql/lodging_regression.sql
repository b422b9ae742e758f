-- Two simple regressions in a row (Frisch, Waugh and Lovell) give the same plane as the normal equations.
WITH countries AS (
    SELECT continente, costo_promedio_hospedaje AS lodging, precio_big_mac_usd AS price, tasa_de_envejecimiento AS rate,
        rate - regr_slope(rate, price) OVER (PARTITION BY continente) * price AS rate_beyond_price
    FROM datos_integrados
    WHERE continente IS NOT NULL AND lodging + price + rate IS NOT NULL
),
with_ageing AS (
    SELECT *,
        CASE WHEN min(price) OVER c < max(price) OVER c AND var_pop(rate_beyond_price) OVER c > 1e-11 * var_pop(rate) OVER c
            THEN regr_slope(lodging, rate_beyond_price) OVER c END AS ageing_coef
    FROM (SELECT * REPLACE (if(isfinite(rate_beyond_price), rate_beyond_price, 0) AS rate_beyond_price) FROM countries)
    WINDOW c AS (PARTITION BY continente)
),
with_price AS (
    SELECT *, regr_slope(lodging - ageing_coef * rate, price) OVER (PARTITION BY continente) AS price_coef,
        lodging - ageing_coef * rate - price_coef * price AS remainder
    FROM with_ageing
)
SELECT continente, count(*) AS n_countries, avg(remainder) AS intercept, any_value(price_coef) AS price_coef,
    any_value(ageing_coef) AS ageing_coef, stddev_pop(remainder) AS rmse,
    CASE WHEN min(lodging) < max(lodging) THEN 1 - var_pop(remainder) / var_pop(lodging) END AS r2
FROM with_price
GROUP BY continente
HAVING count(*) >= 10
