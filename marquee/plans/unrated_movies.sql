SELECT * FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.movie_id AND r.rating IS NOT NULL)
