SELECT movie_id, sum(rating) AS rating_sum, count(rating) AS rating_count, avg(rating) AS rating_avg FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
