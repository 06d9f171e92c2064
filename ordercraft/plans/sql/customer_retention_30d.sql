-- customer_retention_30d: reference statement (DuckDB) over the raw tables as views.
WITH starts AS (
    SELECT customer_id, order_id, min(order_time) AS start_time FROM order_lines
    WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY customer_id, order_id
),
firsts AS (SELECT customer_id, min(start_time) AS first_time FROM starts GROUP BY customer_id),
per_customer AS (
    SELECT f.customer_id, f.first_time,
           max(CASE WHEN s.start_time > f.first_time AND s.start_time <= f.first_time + INTERVAL 30 DAY
                    THEN 1 ELSE 0 END) AS returned
    FROM firsts f JOIN starts s ON f.customer_id = s.customer_id GROUP BY f.customer_id, f.first_time
)
SELECT CAST(date_trunc('month', first_time) AS DATE) AS cohort_month, count(*) AS n_customers,
       CAST(sum(returned) AS BIGINT) AS n_returned, sum(returned) / count(*) AS return_rate
FROM per_customer GROUP BY 1
