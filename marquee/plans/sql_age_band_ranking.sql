SELECT r.movie_id, sum(r.rating) AS rating_sum, count(r.rating) AS rating_count,
       avg(r.rating) AS rating_avg
FROM (SELECT * FROM ratings WHERE rating IS NOT NULL) r
RIGHT JOIN (SELECT user_id FROM users WHERE age_code = 1) u ON r.user_id = u.user_id
GROUP BY r.movie_id
