-- Over a relation `names` with distinct values of pais.
WITH RECURSIVE spellings AS (
    SELECT pais AS spelling, ${folded_name} AS folded
    FROM names
    WHERE pais <> ''
),
shortened AS (SELECT *, unnest(${shortened_forms}) AS form FROM spellings),
links AS MATERIALIZED (
    SELECT DISTINCT a.spelling, b.spelling AS linked
    FROM shortened a JOIN shortened b USING (form)
    WHERE ${within_one_edit}
),
reached AS (
    SELECT spelling AS origin, spelling FROM links GROUP BY spelling HAVING spelling = min(linked)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (spelling)
)
SELECT spelling, min(origin) AS cluster_name, count(*) OVER (PARTITION BY cluster_name) AS cluster_size
FROM reached
GROUP BY spelling
