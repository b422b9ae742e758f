WITH one_sided AS (
    SELECT pais, ${folded_name} AS folded, in_costs, other_source
    FROM (${unmatched_countries}) UNPIVOT (in_other FOR other_source IN (in_prices AS prices, in_ageing AS ageing))
    WHERE in_costs <> in_other
),
shortened AS (SELECT *, unnest(${shortened_forms}) AS form FROM one_sided),
candidates AS (
    SELECT DISTINCT a.pais, other_source, b.pais AS candidate, (a.folded <> b.folded)::INTEGER AS edits
    FROM shortened a JOIN shortened b USING (other_source, form)
    WHERE a.in_costs AND NOT b.in_costs AND ${within_one_edit}
)
SELECT pais, other_source, first(candidate ORDER BY edits, candidate) AS suggestion, min(edits) AS distance,
    count(*) AS n_candidates
FROM candidates
GROUP BY pais, other_source
