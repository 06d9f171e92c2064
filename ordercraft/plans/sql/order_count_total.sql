-- order_count_total: reference statement (DuckDB) over the raw tables as views.
SELECT count(DISTINCT order_id) AS n_orders FROM order_lines
