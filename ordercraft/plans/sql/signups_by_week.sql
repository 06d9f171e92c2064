-- signups_by_week: reference statement (DuckDB) over the raw tables as views.
SELECT CAST((dayofyear(registration_date) + dayofweek(date_trunc('year', registration_date)) - 1) // 7 + 1 AS INTEGER) AS week,
       count(*) AS n_couriers
FROM couriers GROUP BY 1
