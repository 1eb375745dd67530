WITH r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER u AS user_prior_count, avg(rating) OVER u AS user_prior_avg,
       count(*) OVER m AS movie_prior_count, avg(rating) OVER m AS movie_prior_avg
FROM r
WINDOW u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
