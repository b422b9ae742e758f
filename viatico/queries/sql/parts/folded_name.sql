lower(strip_accents(pais))
