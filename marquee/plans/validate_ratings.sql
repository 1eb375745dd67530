WITH d AS (
  SELECT user_id, movie_id, rating, rated_at, count(*) AS k
  FROM ratings GROUP BY user_id, movie_id, rating, rated_at
), v AS (
  SELECT d.*,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'out_of_range'
              WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
              WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
         END AS p
  FROM d
), e AS (SELECT v.*, unnest(range(1, k + 1)) AS i FROM v)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN p IS NOT NULL THEN p WHEN i > 1 THEN 'repeat' END AS problem
FROM e
