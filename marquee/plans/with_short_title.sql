SELECT *, split_part(title, '(', 1) AS short_title FROM movies
