WITH edits AS (FROM source_changes WHERE fuente = 'big_mac')
SELECT w.* REPLACE (
    if(e.pais IS NULL, w.precio_big_mac_usd, e.precio_big_mac_usd) AS precio_big_mac_usd,
    coalesce(strftime(make_timestamp(epoch_us(e.changed_at)), '%Y-%m-%d %H:%M:%S'), w.ultima_actualizacion)
        AS ultima_actualizacion)
FROM datos_integrados w
LEFT JOIN (${latest_edits}) e ON e.pais = w.pais
WHERE e.is_delete IS NOT TRUE
