-- volume_by_hour: reference statement (DuckDB) over the raw tables as views.
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS n_items FROM order_lines GROUP BY 1
