-- item_count: reference statement (DuckDB) over the raw tables as views.
SELECT count(*) AS n_items FROM order_lines
