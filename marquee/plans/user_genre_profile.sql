WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)
SELECT r.user_id, g.genre, count(*) AS rating_count, avg(r.rating) AS rating_avg
FROM ratings r JOIN g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL AND r.user_id IN (SELECT user_id FROM users)
GROUP BY r.user_id, g.genre
