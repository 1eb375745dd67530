WITH s AS (
  SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count, avg(rating) AS rating_avg
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
), t AS (
  SELECT m.movie_id, m.title, m.genres, s.rating_sum, coalesce(s.rating_count, 0) AS rating_count,
         s.rating_avg
  FROM movies m LEFT JOIN s ON s.movie_id = m.movie_id
)
SELECT *,
  CAST(row_number() OVER (ORDER BY rating_avg DESC NULLS LAST, movie_id) AS INTEGER) AS rank_by_avg,
  CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank_by_count
FROM t
