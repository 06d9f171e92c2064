-- append_ratings_validated: reference statement (DuckDB) over the raw tables as views.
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
)
SELECT order_id, rating, review, rated_at,
       coalesce(rating BETWEEN 1 AND 5, FALSE) AND order_id IN (SELECT order_id FROM delivered) AS is_valid
FROM ratings
