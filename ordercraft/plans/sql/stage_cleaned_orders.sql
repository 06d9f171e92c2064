-- stage_cleaned_orders: reference statement (DuckDB) over the raw tables as views.
WITH tr AS (
    SELECT t.*,
           CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_clean,
           TRY_CAST(regexp_extract(lower(regexp_replace(distance, '\s', '', 'g')), '^([0-9]+(\.[0-9]+)?)(km)?$', 1)
                    AS DECIMAL(10,3)) AS distance_km,
           TRY_CAST(regexp_extract(lower(regexp_replace(duration, '\s', '', 'g')), '^([0-9]+)(minutes|minute|mins)?$', 1)
                    AS INTEGER) AS duration_min
    FROM trips t
)
SELECT 'order_lines' AS source_table, 'exclusions' AS column_name, order_id, exclusions AS raw_value FROM order_lines WHERE ((exclusions IS NOT NULL AND NOT regexp_matches(exclusions, '^\s*$') AND lower(trim(exclusions)) <> 'null') AND len(list_filter(string_split(exclusions, ','), lambda t: NOT regexp_matches(trim(t), '^[+-]?[0-9]+$'))) > 0)
UNION ALL
SELECT 'order_lines' AS source_table, 'extras' AS column_name, order_id, extras AS raw_value FROM order_lines WHERE ((extras IS NOT NULL AND NOT regexp_matches(extras, '^\s*$') AND lower(trim(extras)) <> 'null') AND len(list_filter(string_split(extras, ','), lambda t: NOT regexp_matches(trim(t), '^[+-]?[0-9]+$'))) > 0)
UNION ALL
SELECT 'trips' AS source_table, 'pickup_time' AS column_name, order_id, pickup_time AS raw_value FROM tr WHERE ((pickup_time IS NOT NULL AND NOT regexp_matches(pickup_time, '^\s*$') AND lower(trim(pickup_time)) <> 'null') AND pickup_clean IS NULL)
UNION ALL
SELECT 'trips' AS source_table, 'distance' AS column_name, order_id, distance AS raw_value FROM tr WHERE ((distance IS NOT NULL AND NOT regexp_matches(distance, '^\s*$') AND lower(trim(distance)) <> 'null') AND distance_km IS NULL)
UNION ALL
SELECT 'trips' AS source_table, 'duration' AS column_name, order_id, duration AS raw_value FROM tr WHERE ((duration IS NOT NULL AND NOT regexp_matches(duration, '^\s*$') AND lower(trim(duration)) <> 'null') AND duration_min IS NULL)
