-- overdue_orders_stream: reference statement (DuckDB) over the raw tables as views.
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
ordered AS (SELECT order_id, min(order_time) AS order_time FROM order_lines GROUP BY order_id),
picked AS (SELECT order_id, min(pickup_time) AS pickup_time, count(cancellation) AS n_cancelled FROM clean_trips GROUP BY order_id),
due AS (
    SELECT o.order_id, o.order_time + to_minutes(q.promised_min) AS due_time
    FROM ordered o JOIN delivery_quotes q ON o.order_id = q.order_id
)
SELECT d.order_id, d.due_time, p.pickup_time
FROM due d LEFT JOIN picked p ON d.order_id = p.order_id
WHERE d.due_time <= (SELECT max(order_time) FROM order_lines) AND coalesce(p.n_cancelled, 0) = 0
  AND (p.pickup_time IS NULL OR p.pickup_time > d.due_time)
