SELECT continente, num_paises, round(COLUMNS('.*_prom.*')::DECIMAL(38, 8), 2)::DOUBLE AS '\0'
FROM (${continent_means})
ORDER BY 5 DESC NULLS LAST, continente
