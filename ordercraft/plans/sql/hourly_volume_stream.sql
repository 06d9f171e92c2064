-- hourly_volume_stream: reference statement (DuckDB) over the raw tables as views.
SELECT date_trunc('hour', order_time) AS window_start, date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_items
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
