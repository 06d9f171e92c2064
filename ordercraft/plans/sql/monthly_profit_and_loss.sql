-- monthly_profit_and_loss: reference statement (DuckDB) over the raw tables as views.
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
sold AS (
    SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, product_id, exclusions, extras
    FROM clean_lines WHERE order_id IN (SELECT order_id FROM delivered WHERE order_id IS NOT NULL)
),
parsed AS (
    SELECT product_id, list_transform(string_split(components, ','), lambda t: TRY_CAST(CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN trim(t) END AS INTEGER)) AS ids
    FROM recipes
),
amounts AS (
    SELECT s.month, coalesce(p.price, 0) AS item_sales, 0 AS extras_fees, 0 AS ingredient_cost, 0 AS courier_pay
    FROM sold s LEFT JOIN prices p ON s.product_id = p.product_id
    UNION ALL
    SELECT x.month, 0, coalesce(c.extra_fee, 1.00), 0, 0
    FROM (SELECT month, unnest(extras) AS id FROM sold) x LEFT JOIN component_costs c ON x.id = c.component_id
    UNION ALL
    SELECT s.month, 0, 0, s.n * c.unit_cost * greatest(0, len(list_filter(coalesce(r.ids, []), lambda i: i = c.component_id))
               + len(list_filter(s.extras, lambda i: i = c.component_id)) - len(list_filter(s.exclusions, lambda i: i = c.component_id))), 0
    FROM (SELECT month, product_id, exclusions, extras, count(*) AS n FROM sold GROUP BY ALL) s
    CROSS JOIN component_costs c LEFT JOIN parsed r ON s.product_id = r.product_id
    UNION ALL
    SELECT CAST(date_trunc('month', pickup_time) AS DATE), 0, 0, 0, 0.30 * distance_km FROM delivered
)
SELECT month, sum(item_sales) AS item_sales, sum(extras_fees) AS extras_fees, coalesce(sum(ingredient_cost), 0) AS ingredient_cost,
       sum(courier_pay) AS courier_pay,
       sum(item_sales) + sum(extras_fees) - coalesce(sum(ingredient_cost), 0) - sum(courier_pay) AS profit
FROM amounts GROUP BY month
