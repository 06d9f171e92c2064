-- review_words: reference statement (DuckDB) over the raw tables as views.
WITH used AS (
    SELECT row_number() OVER () AS id, rating <= 2 AS low, review FROM (SELECT DISTINCT * FROM ratings)
    WHERE rating BETWEEN 1 AND 5 AND review IS NOT NULL
),
words AS (SELECT DISTINCT id, low, lower(unnest(regexp_extract_all(review, '\p{L}[\p{L}\p{M}]*'))) AS word FROM used)
SELECT word, count(*) AS n_reviews, count(*) FILTER (WHERE low) AS n_low,
       count(*) FILTER (WHERE low) / count(*) / nullif((SELECT avg(CAST(low AS INT)) FROM used), 0) AS lift
FROM words GROUP BY word
