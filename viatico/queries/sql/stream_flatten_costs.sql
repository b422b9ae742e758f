SELECT coleccion, _id, reason FROM (${malformed_documents}) SEMI JOIN cost_docs USING (coleccion, _id)
UNION ALL BY NAME
SELECT * FROM (${extract_costs})
