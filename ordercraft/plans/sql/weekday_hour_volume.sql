-- weekday_hour_volume: reference statement (DuckDB) over the raw tables as views.
SELECT dayname(CAST(order_time AS DATE)) AS day_of_week, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       count(*) AS n_items
FROM order_lines GROUP BY 1, 2
