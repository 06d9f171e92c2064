-- stage_tables: reference statement (DuckDB) over the raw tables as views.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, exclusions NULLS FIRST,
                                       extras NULLS FIRST, customer_id NULLS FIRST, order_time NULLS FIRST) AS record_id,
           order_id, customer_id, product_id, exclusions, extras, order_time
    FROM order_lines
)
SELECT record_id, order_id, customer_id, product_id, list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS exclusions,
       list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS extras, order_time
FROM numbered
