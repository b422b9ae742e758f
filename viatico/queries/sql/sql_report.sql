WITH regions AS (
    SELECT region, count(*) AS num_paises, avg(precio_big_mac_usd) AS big_mac_promedio_usd,
        max(costo_alto_hospedaje) AS hospedaje_max_usd, sum(poblacion) / 1e6 AS poblacion_millones
    FROM datos_integrados
    WHERE region IS NOT NULL
    GROUP BY region
)
SELECT region, num_paises,
    round_even((COLUMNS('.*_(usd|millones)')::DECIMAL(30, 8) * 100)::DOUBLE, 0) / 100 AS '\0'
FROM regions
