WITH inactive AS (
  SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING max(order_time) < TIMESTAMP '2022-01-01'
), orders AS (
  SELECT DISTINCT order_id FROM order_lines WHERE customer_id IN (SELECT customer_id FROM inactive)
), l AS (
  SELECT order_id, count(*) AS n_lines,
         count(*) FILTER (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM inactive)) AS n_named
  FROM order_lines GROUP BY order_id
), r AS (
  SELECT order_id, count(*) AS n_ratings,
         count(*) FILTER (review IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders)) AS n_reviews
  FROM ratings GROUP BY order_id
)
SELECT order_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_named, 0) AS n_named,
       coalesce(n_ratings, 0) AS n_ratings, coalesce(n_reviews, 0) AS n_reviews
FROM l FULL JOIN r USING (order_id)
