SELECT *
FROM (${continent_summary})
    AS summary (continente, paises, envej_prom_pct, big_mac_prom_usd, costo_diario_prom_usd, costo_diario_min_usd)
