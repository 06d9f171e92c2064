-- courier_shift_sessions: reference statement (DuckDB) over the raw tables as views.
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
pts AS (SELECT courier_id, pickup_time, count(*) AS c FROM delivered WHERE courier_id IS NOT NULL GROUP BY 1, 2),
flagged AS (
    SELECT *, CASE WHEN lag(pickup_time) OVER w IS NULL
                     OR date_diff('second', lag(pickup_time) OVER w, pickup_time) > 3600 THEN 1 ELSE 0 END AS st
    FROM pts WINDOW w AS (PARTITION BY courier_id ORDER BY pickup_time)
),
numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY courier_id ORDER BY pickup_time ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT courier_id, min(pickup_time) AS session_start, max(pickup_time) AS session_end, CAST(sum(c) AS BIGINT) AS n_trips
FROM numbered GROUP BY courier_id, sid
