WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated
  FROM ratings WHERE rating IS NOT NULL
)
SELECT user_id, movie_id, rating, rated_at, times_rated FROM r WHERE rn = 1
