SELECT pais, continente, region, measure, split_part(measure, '_', 2) AS tier, split_part(measure, '_', 3) AS category, amount
FROM datos_integrados UNPIVOT (amount FOR measure IN (${cost_columns}))
