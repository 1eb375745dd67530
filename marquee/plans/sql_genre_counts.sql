WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)
SELECT genre, count(*) AS movie_count FROM g GROUP BY genre
ORDER BY movie_count DESC, genre
