SELECT 'envejecimiento' AS dataset, count(*) AS n_rows FROM envejecimiento
UNION ALL SELECT 'poblacion_costos', count(*) FROM poblacion_costos
UNION ALL SELECT 'datos_integrados', count(*) FROM datos_integrados
UNION ALL SELECT 'big_mac', count(*) FROM price_docs
UNION ALL
SELECT name, count(coleccion)
FROM unnest(['europa', 'africa', 'america', 'asia']) AS collections (name)
LEFT JOIN cost_docs ON coleccion = name
GROUP BY name
