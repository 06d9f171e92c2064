-- late_delivery_rate: reference statement (DuckDB) over the raw tables as views.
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
delivered AS (
    SELECT DISTINCT * FROM clean_trips
    WHERE pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min IS NOT NULL
),
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS t FROM order_lines GROUP BY order_id),
took AS (
    SELECT o.order_id, min(date_diff('minute', o.t, d.pickup_time) + d.duration_min) AS m
    FROM o JOIN delivered d ON o.order_id = d.order_id WHERE o.t IS NOT NULL GROUP BY o.order_id
)
SELECT o.customer_id, CAST(date_trunc('month', o.t) AS DATE) AS order_month, count(*) AS n_orders,
       count(*) FILTER (WHERE m > q.promised_min) AS n_late, count(*) FILTER (WHERE m > q.promised_min) / count(*) AS late_share
FROM o JOIN took ON o.order_id = took.order_id JOIN delivery_quotes q ON o.order_id = q.order_id AND q.promised_min IS NOT NULL
GROUP BY 1, 2
