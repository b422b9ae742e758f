SELECT coleccion, _id, pais, continente
FROM (SELECT *, lower(strip_accents(trim(continente, ${white_space}))) AS named FROM (${extract_costs}))
WHERE named IN ('europa', 'africa', 'america', 'asia') AND named <> coleccion
