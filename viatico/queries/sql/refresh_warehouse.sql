WITH integrated AS (${integrate_sources}),
guard AS (SELECT count(*) > 0 AND count(*) = count(DISTINCT pais) AS passes FROM integrated)
SELECT *, '2026-03-01 00:30:00' AS ultima_actualizacion FROM integrated WHERE (SELECT passes FROM guard)
UNION ALL
SELECT * FROM datos_integrados WHERE NOT (SELECT passes FROM guard)
