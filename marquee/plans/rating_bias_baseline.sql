WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
g AS (SELECT avg(rating) AS mu, count(*) AS n FROM r),
m AS (
  SELECT movie_id, avg(rating) - (SELECT mu FROM g) AS bias, count(*) AS n
  FROM r GROUP BY movie_id
),
u AS (
  SELECT r.user_id, avg(r.rating - (SELECT mu FROM g) - m.bias) AS bias, count(*) AS n
  FROM r JOIN m ON m.movie_id = r.movie_id GROUP BY r.user_id
)
SELECT 'global' AS entity, CAST(0 AS BIGINT) AS id, mu AS bias, n FROM g
UNION ALL SELECT 'movie', movie_id, bias, n FROM m
UNION ALL SELECT 'user', user_id, bias, n FROM u
