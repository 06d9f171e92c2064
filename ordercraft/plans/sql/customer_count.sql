-- customer_count: reference statement (DuckDB) over the raw tables as views.
SELECT count(DISTINCT customer_id) AS n_customers FROM order_lines
