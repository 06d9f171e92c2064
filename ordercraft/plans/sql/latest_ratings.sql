-- latest_ratings: reference statement (DuckDB) over the raw tables as views.
SELECT order_id, rating, review, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rated_at DESC, rating DESC NULLS LAST,
                                                                  review DESC NULLS LAST) AS rn
    FROM ratings)
WHERE rn = 1
