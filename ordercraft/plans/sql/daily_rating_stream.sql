-- daily_rating_stream: reference statement (DuckDB) over the raw tables as views.
SELECT CAST(rated_at AS DATE) AS rating_date, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1
