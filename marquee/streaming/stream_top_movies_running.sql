SELECT movie_id, count(*) AS rating_count
FROM ratings
WHERE rating IS NOT NULL
GROUP BY movie_id
ORDER BY rating_count DESC, movie_id
LIMIT 10
