-- line_components: reference statement (DuckDB) over the raw tables as views.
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
pairs AS (
    SELECT n.record_id, p.product_name, rc.component_id, rc.component_name,
           list_filter(list_transform(string_split(coalesce(n.exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS ex, list_filter(list_transform(string_split(coalesce(n.extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS xt
    FROM numbered n JOIN products p ON n.product_id = p.product_id JOIN recipe_components rc ON rc.product_id = n.product_id
),
kept AS (
    SELECT record_id, product_name, component_name,
           CASE WHEN list_contains(xt, component_id) THEN '2x' ELSE '' END || component_name AS v
    FROM pairs WHERE NOT list_contains(ex, component_id)
),
joined AS (
    SELECT record_id, product_name, string_agg(v, ', ' ORDER BY component_name, v) AS s FROM kept GROUP BY record_id, product_name
)
SELECT record_id, CASE WHEN product_name IS NULL THEN s ELSE product_name || ':' || s END AS components FROM joined
