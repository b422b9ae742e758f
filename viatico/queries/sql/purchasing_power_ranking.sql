SELECT pais, continente, round((${mid} / precio_big_mac_usd)::DECIMAL(38, 8), 2)::DOUBLE AS big_macs_per_day,
    rank() OVER (ORDER BY big_macs_per_day) AS world_rank,
    CASE WHEN continente IS NOT NULL THEN rank() OVER (PARTITION BY continente ORDER BY big_macs_per_day) END
        AS continent_rank
FROM datos_integrados
WHERE ${mid} IS NOT NULL AND precio_big_mac_usd > 0
