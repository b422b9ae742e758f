WITH documents AS (SELECT *, true AS is_price FROM price_docs)
SELECT _id, pais, precio_big_mac_usd FROM (${price_rows})
