SELECT u.gender, u.age_code, r.movie_id, sum(r.rating) AS rating_sum,
       count(*) AS rating_count, avg(r.rating) AS rating_avg
FROM ratings r JOIN users u ON u.user_id = r.user_id
WHERE r.rating IS NOT NULL AND r.movie_id IN (SELECT movie_id FROM movies)
GROUP BY u.gender, u.age_code, r.movie_id
