-- signups_by_week_anchored: reference statement (DuckDB) over the raw tables as views.
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7.0) + 1 AS INTEGER) AS week, count(*) AS n_couriers
FROM couriers GROUP BY 1
