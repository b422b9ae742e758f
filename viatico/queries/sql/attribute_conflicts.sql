SELECT id_pais, w.pais,
    nullif(a.continente, '') <> nullif(w.continente, '') AS continente_differs,
    nullif(a.region, '') <> nullif(w.region, '') AS region_differs,
    nullif(a.capital, '') <> nullif(w.capital, '') AS capital_differs,
    a.poblacion <> w.poblacion AS poblacion_differs
FROM envejecimiento a JOIN datos_integrados w ON w.pais = trim(a.nombre_pais, ${white_space})
WHERE continente_differs OR region_differs OR capital_differs OR poblacion_differs
