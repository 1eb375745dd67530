WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)
SELECT o.occupation, g.genre, count(*) AS rating_count
FROM ratings r
JOIN users u ON u.user_id = r.user_id
JOIN occupations o ON o.occupation_id = u.occupation_id
JOIN g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
GROUP BY o.occupation, g.genre
