WITH filled AS (
    UNPIVOT (SELECT 'envejecimiento' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM envejecimiento)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'poblacion_costos' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM poblacion_costos)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
    UNION ALL
    UNPIVOT (SELECT 'datos_integrados' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM datos_integrados)
    ON COLUMNS(* EXCLUDE (table_name, n_rows))
)
SELECT table_name, name AS column_name, n_rows, n_rows - value AS n_missing FROM filled
