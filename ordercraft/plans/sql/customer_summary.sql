-- customer_summary: reference statement (DuckDB) over the raw tables as views.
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
clean_lines AS (
    SELECT order_id, customer_id, product_id,
           list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS exclusions,
           list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS extras,
           order_time
    FROM order_lines
),
dk AS (SELECT order_id, count(*) AS k FROM delivered GROUP BY order_id),
x AS (
    SELECT l.customer_id, l.order_id, l.order_time, coalesce(dk.k, 0) AS k, pr.price,
           (len(l.exclusions) > 0 OR len(l.extras) > 0) AS changed
    FROM clean_lines l LEFT JOIN dk ON l.order_id = dk.order_id LEFT JOIN prices pr ON l.product_id = pr.product_id
    WHERE l.customer_id IS NOT NULL
)
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items, CAST(sum(k) AS BIGINT) AS n_delivered,
       CAST(sum(CASE WHEN changed THEN k ELSE 0 END) AS BIGINT) AS n_changed,
       CAST(coalesce(sum(price * k), 0) AS DECIMAL(22,2)) AS revenue,
       min(order_time) AS first_order, max(order_time) AS last_order
FROM x GROUP BY customer_id
