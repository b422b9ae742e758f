-- The accepted cost documents of a relation `documents`, flattened.
SELECT * EXCLUDE (poblacion, ${cost_columns}),
    CASE WHEN regexp_full_match(COLUMNS('^(poblacion|costo_.*)$'), ${decimal_literal})
        THEN COLUMNS('^(poblacion|costo_.*)$')::DOUBLE END AS '\1'
FROM (${cost_texts})
