-- Common table expressions: the announced snapshots, their extracts, their join and its verdict.
announced AS (SELECT DISTINCT snapshot_id, taken_at FROM snapshot_notices),
documents AS (
    SELECT *, fuente = 'big_mac' AS is_price FROM snapshot_records
    WHERE fuente IN ('europa', 'africa', 'america', 'asia', 'big_mac')
),
cost_rows AS (${cost_rows}),
price_rows AS (SELECT snapshot_id, pais, precio_big_mac_usd FROM (${price_rows})),
ageing_rows AS (
    SELECT snapshot_id, trim(j ->> '/nombre_pais', ${white_space}) AS pais,
        CASE WHEN json_type(j, '/tasa_de_envejecimiento') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '/tasa_de_envejecimiento')::DOUBLE END AS tasa_de_envejecimiento
    FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc END AS j FROM snapshot_records WHERE fuente = 'envejecimiento')
    WHERE json_type(j, '/nombre_pais') = 'VARCHAR'
),
integrated AS (
    SELECT snapshot_id, pais, ${value_columns}, count(*) OVER (PARTITION BY snapshot_id, pais) AS n_copies
    FROM cost_rows JOIN price_rows USING (snapshot_id, pais) JOIN ageing_rows USING (snapshot_id, pais)
),
run_log AS (
    SELECT *, CASE WHEN n_integrated = 0 THEN 'empty' WHEN n_repeated > 0 THEN 'repeated_key' ELSE 'ok' END AS status
    FROM (
        SELECT a.*,
            (SELECT count(*) FROM cost_rows WHERE snapshot_id = a.snapshot_id) AS n_costs,
            (SELECT count(*) FROM price_rows WHERE snapshot_id = a.snapshot_id) AS n_prices,
            (SELECT count(*) FROM ageing_rows WHERE snapshot_id = a.snapshot_id) AS n_ageing,
            (SELECT count(*) FROM integrated WHERE snapshot_id = a.snapshot_id) AS n_integrated,
            (SELECT count(DISTINCT pais) FROM integrated WHERE snapshot_id = a.snapshot_id AND n_copies > 1) AS n_repeated
        FROM announced a
    )
)
