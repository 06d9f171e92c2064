-- component_usage: reference statement (DuckDB) over the raw tables as views.
WITH recipe_ids AS (
    SELECT product_id, UNNEST(list_filter(list_transform(string_split(coalesce(components, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM recipes
),
recipe_components AS (
    SELECT r.product_id, r.component_id, c.component_name
    FROM recipe_ids r JOIN components c ON r.component_id = c.component_id
),
l AS (SELECT order_id, product_id, order_time, list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS ex, list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS xt FROM order_lines)
SELECT rc.component_name, CAST(sum(CASE WHEN list_contains(l.xt, rc.component_id) THEN 2 WHEN list_contains(l.ex, rc.component_id) THEN 0 ELSE 1 END) AS BIGINT) AS quantity
FROM l JOIN recipe_components rc ON l.product_id = rc.product_id
GROUP BY rc.component_name ORDER BY quantity DESC
