-- order_count: reference statement (DuckDB) over the raw tables as views.
SELECT customer_id, count(DISTINCT order_id) AS n_orders FROM order_lines GROUP BY customer_id
