-- append_ratings: reference statement (DuckDB) over the raw tables as views.
SELECT order_id, rating, review, rated_at FROM ratings
