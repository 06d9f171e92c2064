-- revenue_with_extras_delivered: reference statement (DuckDB) over the raw tables as views.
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
revenue AS (
    SELECT l.product_id, p.product_name, CAST(sum(pr.price) AS DECIMAL(22,2)) AS revenue
    FROM order_lines l JOIN delivered d ON l.order_id = d.order_id
    JOIN products p ON l.product_id = p.product_id
    LEFT JOIN prices pr ON l.product_id = pr.product_id
    GROUP BY l.product_id, p.product_name
)
SELECT CAST((SELECT coalesce(sum(revenue), 0) FROM revenue)
            + 1.00 * (SELECT coalesce(sum(len(list_filter(list_transform(string_split(coalesce(l.extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL))), 0)
                      FROM order_lines l JOIN delivered d ON l.order_id = d.order_id) AS DECIMAL(22,2)) AS revenue
