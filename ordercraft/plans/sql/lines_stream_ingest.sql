-- lines_stream_ingest: reference statement (DuckDB) over the raw tables as views.
WITH clean_lines AS (
    SELECT order_id, customer_id, product_id,
           list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS exclusions,
           list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS extras,
           order_time
    FROM order_lines
)
SELECT * FROM clean_lines
