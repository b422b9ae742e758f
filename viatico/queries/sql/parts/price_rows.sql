-- The accepted price documents of a relation `documents`, flattened.
SELECT *,
    CASE WHEN regexp_full_match(j ->> '/precio_big_mac_usd', ${decimal_literal})
        THEN (j ->> '/precio_big_mac_usd')::DOUBLE END AS precio_big_mac_usd
FROM (${judged_documents})
WHERE reason IS NULL AND is_price
