-- delivery_report: reference statement (DuckDB) over the raw tables as views.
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
pairs AS (SELECT DISTINCT order_id, rating FROM ratings),
rl AS (
    SELECT p.order_id AS rid, p.rating, l.customer_id, l.order_id AS lid, l.order_time
    FROM pairs p LEFT JOIN order_lines l ON p.order_id = l.order_id
),
j AS (
    SELECT rl.*, d.courier_id, d.pickup_time, d.distance_km, d.duration_min
    FROM rl JOIN delivered d ON rl.rid = d.order_id
)
SELECT customer_id, lid AS order_id, courier_id, rating, order_time, pickup_time, date_diff('minute', order_time, pickup_time) AS lead_min, duration_min,
       CASE WHEN duration_min = 0 THEN NULL ELSE ((200 * (CAST(distance_km * 1000 AS BIGINT) * 60) + (CAST(duration_min AS BIGINT) * 1000)) // (2 * (CAST(duration_min AS BIGINT) * 1000))) / 100.0 END AS speed_kmh, count(*) AS n_items
FROM j GROUP BY customer_id, lid, courier_id, rating, order_time, pickup_time, distance_km, duration_min
