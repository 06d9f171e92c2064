-- volume_by_weekday: reference statement (DuckDB) over the raw tables as views.
SELECT dayname(CAST(order_time AS DATE)) AS day_of_week, count(*) AS volume FROM order_lines GROUP BY 1
