SELECT movie_id, count(rating) AS rating_count FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
