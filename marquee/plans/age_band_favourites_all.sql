WITH s AS (
  SELECT u.age_code, r.movie_id, sum(r.rating) AS rating_sum, count(r.rating) AS rating_count,
         avg(r.rating) AS rating_avg
  FROM ratings r JOIN users u ON u.user_id = r.user_id
  WHERE r.rating IS NOT NULL
  GROUP BY u.age_code, r.movie_id
), ranked AS (
  SELECT s.age_code, m.movie_id, m.title, s.rating_sum, s.rating_count, s.rating_avg,
         row_number() OVER (PARTITION BY s.age_code
                            ORDER BY s.rating_avg DESC, s.rating_count DESC, m.title, m.movie_id)
           AS rank
  FROM s JOIN movies m ON m.movie_id = s.movie_id
)
SELECT age_code, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_sum, rating_count,
       rating_avg
FROM ranked WHERE rank <= 10
ORDER BY age_code, rank
