WITH countries AS (FROM datos_integrados)
${rounded_continent_means}
