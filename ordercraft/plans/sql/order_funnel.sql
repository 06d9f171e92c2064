-- order_funnel: reference statement (DuckDB) over the raw tables as views.
WITH clean_trips AS (
    SELECT order_id, courier_id,
           CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
           TRY_CAST(regexp_extract(lower(regexp_replace(distance, '\s', '', 'g')), '^([0-9]+(\.[0-9]+)?)(km)?$', 1)
                    AS DECIMAL(10,3)) AS distance_km,
           TRY_CAST(regexp_extract(lower(regexp_replace(duration, '\s', '', 'g')), '^([0-9]+)(minutes|minute|mins)?$', 1)
                    AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null'
                THEN NULL ELSE cancellation END AS cancellation
    FROM trips
),
orders AS (SELECT order_id, CAST(min(order_time) AS DATE) AS order_date FROM order_lines GROUP BY order_id),
trip_flags AS (
    SELECT order_id,
           max(CASE WHEN pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min IS NOT NULL
                    THEN 1 ELSE 0 END) AS delivered,
           max(CASE WHEN cancellation IS NOT NULL THEN 1 ELSE 0 END) AS cancelled
    FROM clean_trips GROUP BY order_id
),
rated AS (SELECT DISTINCT order_id FROM ratings)
SELECT o.order_date, count(*) AS n_orders, count(f.delivered) AS n_dispatched,
       CAST(coalesce(sum(f.delivered), 0) AS BIGINT) AS n_delivered,
       CAST(coalesce(sum(f.cancelled), 0) AS BIGINT) AS n_cancelled, count(r.order_id) AS n_rated
FROM orders o LEFT JOIN trip_flags f ON o.order_id = f.order_id LEFT JOIN rated r ON o.order_id = r.order_id
GROUP BY o.order_date
