SELECT m.movie_id, r.user_id, r.rating, m.title FROM (SELECT * FROM ratings WHERE rating IS NOT NULL) r RIGHT JOIN movies m ON m.movie_id = r.movie_id
