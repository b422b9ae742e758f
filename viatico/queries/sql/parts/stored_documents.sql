SELECT coleccion, _id, pos, doc, false AS is_price FROM cost_docs
UNION ALL
SELECT 'big_mac', _id, pos, doc, true FROM price_docs
