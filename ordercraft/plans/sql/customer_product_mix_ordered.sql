-- customer_product_mix_ordered: reference statement (DuckDB) over the raw tables as views.
SELECT l.customer_id, p.product_name, count(*) AS n_items
FROM order_lines l JOIN products p ON l.product_id = p.product_id
GROUP BY l.customer_id, p.product_name
