-- line_labels: reference statement (DuckDB) over the raw tables as views.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, exclusions NULLS FIRST,
                                       extras NULLS FIRST, customer_id NULLS FIRST, order_time NULLS FIRST) AS record_id,
           order_id, customer_id, product_id, exclusions, extras, order_time
    FROM order_lines
),
ex AS (
    SELECT n.record_id, list_sort(list(c.component_name)) AS names
    FROM (SELECT record_id, UNNEST(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM numbered) n
    JOIN components c ON n.component_id = c.component_id GROUP BY n.record_id
),
xt AS (
    SELECT n.record_id, list_sort(list(c.component_name)) AS names
    FROM (SELECT record_id, UNNEST(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM numbered) n
    JOIN components c ON n.component_id = c.component_id GROUP BY n.record_id
)
SELECT n.record_id, n.customer_id, n.product_id, n.order_time,
       concat_ws(' - ', p.product_name,
                 CASE WHEN ex.names IS NOT NULL THEN 'Exclusion ' || array_to_string(ex.names, ', ') END,
                 CASE WHEN xt.names IS NOT NULL THEN 'Extra ' || array_to_string(xt.names, ',') END) AS label
FROM numbered n JOIN products p ON n.product_id = p.product_id
LEFT JOIN ex ON n.record_id = ex.record_id LEFT JOIN xt ON n.record_id = xt.record_id
