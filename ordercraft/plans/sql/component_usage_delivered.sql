-- component_usage_delivered: reference statement (DuckDB) over the raw tables as views.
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
recipe_ids AS (
    SELECT product_id, UNNEST(list_filter(list_transform(string_split(coalesce(components, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL)) AS component_id FROM recipes
),
recipe_components AS (
    SELECT r.product_id, r.component_id, c.component_name
    FROM recipe_ids r JOIN components c ON r.component_id = c.component_id
),
l AS (SELECT order_id, product_id, order_time, list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS ex, list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)), lambda v: v IS NOT NULL) AS xt FROM order_lines WHERE order_id IN (SELECT order_id FROM delivered))
SELECT rc.component_name, CAST(sum(CASE WHEN list_contains(l.xt, rc.component_id) THEN 2 WHEN list_contains(l.ex, rc.component_id) THEN 0 ELSE 1 END) AS BIGINT) AS quantity
FROM l JOIN recipe_components rc ON l.product_id = rc.product_id
GROUP BY rc.component_name ORDER BY quantity DESC
