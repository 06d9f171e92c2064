-- build_recipe_tables: reference statement (DuckDB) over the raw tables as views.
WITH recipe_ids AS (
    SELECT product_id, UNNEST(list_filter(list_transform(string_split(coalesce(components, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM recipes
),
recipe_components AS (
    SELECT r.product_id, r.component_id, c.component_name
    FROM recipe_ids r JOIN components c ON r.component_id = c.component_id
)
SELECT rc.product_id, p.product_name, rc.component_id, rc.component_name
FROM recipe_components rc LEFT JOIN products p ON rc.product_id = p.product_id
