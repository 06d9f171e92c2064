-- exclusion_frequency: reference statement (DuckDB) over the raw tables as views.
SELECT c.component_name, count(*) AS n
FROM (SELECT UNNEST(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM order_lines) e
JOIN components c ON e.component_id = c.component_id
GROUP BY c.component_name
ORDER BY n DESC
