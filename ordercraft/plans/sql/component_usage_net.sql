-- component_usage_net: reference statement (DuckDB) over the raw tables as views.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, exclusions NULLS FIRST,
                                       extras NULLS FIRST, customer_id NULLS FIRST, order_time NULLS FIRST) AS record_id,
           order_id, customer_id, product_id, exclusions, extras, order_time
    FROM order_lines
),
recipe_ids AS (
    SELECT product_id, UNNEST(list_filter(list_transform(string_split(coalesce(components, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM recipes
),
recipe_components AS (
    SELECT r.product_id, r.component_id, c.component_name
    FROM recipe_ids r JOIN components c ON r.component_id = c.component_id
),
recipe_lists AS (SELECT product_id, list(component_id) AS ids FROM recipe_components GROUP BY product_id),
l AS (
    SELECT n.record_id, coalesce(r.ids, []) AS rids, list_filter(list_transform(string_split(coalesce(n.exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS ex, list_filter(list_transform(string_split(coalesce(n.extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS xt
    FROM numbered n LEFT JOIN recipe_lists r ON n.product_id = r.product_id
),
cand AS (SELECT record_id, rids, ex, xt, UNNEST(list_distinct(list_concat(rids, xt))) AS c FROM l),
q AS (
    SELECT c, greatest(0, len(list_filter(rids, lambda i: i = c)) + len(list_filter(xt, lambda i: i = c))
                          - len(list_filter(ex, lambda i: i = c))) AS q
    FROM cand
)
SELECT comp.component_name, CAST(sum(q.q) AS BIGINT) AS quantity
FROM q JOIN components comp ON q.c = comp.component_id
GROUP BY comp.component_name HAVING sum(q.q) > 0 ORDER BY quantity DESC
