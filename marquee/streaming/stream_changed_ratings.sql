WITH given AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM rating_feed
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
)
SELECT a.user_id, a.movie_id, a.rating, a.rated_at, b.rating AS new_rating, b.rated_at AS changed_at
FROM given a JOIN given b
  ON a.user_id = b.user_id AND a.movie_id = b.movie_id AND a.rating <> b.rating
 AND b.rated_at > a.rated_at AND b.rated_at <= a.rated_at + INTERVAL 7 DAY
