-- courier_utilization: reference statement (DuckDB) over the raw tables as views.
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
drives AS (
    SELECT courier_id, epoch(pickup_time) AS s, max(epoch(pickup_time) + duration_min * 60) AS e
    FROM delivered WHERE courier_id IS NOT NULL GROUP BY courier_id, pickup_time
),
marked AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY courier_id ORDER BY s) <= 3600 THEN 0 ELSE 1 END AS first FROM drives),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY courier_id ORDER BY s) AS session FROM marked),
latest AS (
    SELECT *, max(e) OVER (PARTITION BY courier_id, session ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM numbered
),
sessions AS (
    SELECT courier_id, session, max(e) - min(s) AS len, sum(greatest(0, e - greatest(s, coalesce(before, s)))) AS driven
    FROM latest GROUP BY courier_id, session
)
SELECT courier_id, count(*) AS n_sessions, CAST(sum(len) AS BIGINT) AS session_sec, CAST(sum(driven) AS BIGINT) AS driving_sec,
       CASE WHEN sum(len) > 0 THEN sum(driven) / sum(len) END AS utilization
FROM sessions GROUP BY courier_id
