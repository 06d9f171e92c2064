-- kitchen_load_by_hour: reference statement (DuckDB) over the raw tables as views.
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
o AS (SELECT order_id, min(order_time) AS s, count(*) AS n FROM order_lines GROUP BY order_id),
p AS (SELECT order_id, min(pickup_time) AS e FROM delivered GROUP BY order_id),
prep AS (SELECT s, e, n FROM o JOIN p ON o.order_id = p.order_id WHERE e > s),
parts AS (
    SELECT h, greatest(s, h) AS s, e, n
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM prep)
),
moments AS (
    SELECT h, moment, sum(k) AS k, sum(m) AS m FROM (
        SELECT h, s AS moment, 1 AS k, n AS m FROM parts UNION ALL
        SELECT h, e, -1, -n FROM parts WHERE e < h + INTERVAL 1 HOUR)
    GROUP BY h, moment
),
running AS (SELECT h, sum(k) OVER (PARTITION BY h ORDER BY moment) AS k, sum(m) OVER (PARTITION BY h ORDER BY moment) AS m FROM moments)
SELECT h AS hour_start, CAST(max(k) AS BIGINT) AS peak_orders, CAST(max(m) AS BIGINT) AS peak_items FROM running GROUP BY h
