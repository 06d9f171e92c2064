-- order_profit: reference statement (DuckDB) over the raw tables as views.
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
dist AS (SELECT order_id, sum(distance_km) AS distance_km FROM delivered GROUP BY order_id),
lo AS (
    SELECT l.order_id, count(*) AS n, sum(pr.price) AS rev
    FROM order_lines l LEFT JOIN prices pr ON l.product_id = pr.product_id GROUP BY l.order_id
)
SELECT d.order_id, coalesce(lo.n, 0) AS n_items, CAST(coalesce(lo.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(d.distance_km AS DECIMAL(20,3)) AS distance_km,
       CAST(coalesce(lo.rev, 0) - 0.30 * d.distance_km AS DECIMAL(24,5)) AS profit
FROM dist d LEFT JOIN lo ON d.order_id = lo.order_id
