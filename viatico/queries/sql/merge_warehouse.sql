WITH refreshed AS (${refresh_warehouse}),
unchanged AS (
    SELECT pais, ${value_columns} FROM refreshed
    INTERSECT
    SELECT pais, ${value_columns} FROM datos_integrados
)
SELECT * FROM refreshed ANTI JOIN unchanged USING (pais)
UNION ALL
SELECT * FROM datos_integrados SEMI JOIN unchanged USING (pais)
