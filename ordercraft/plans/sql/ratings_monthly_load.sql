-- ratings_monthly_load: reference statement (DuckDB) over the raw tables as views.
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS batch_month, count(*) AS n_appended,
       CAST(sum(count(*)) OVER (ORDER BY date_trunc('month', rated_at)) AS BIGINT) AS n_stored
FROM ratings GROUP BY date_trunc('month', rated_at)
