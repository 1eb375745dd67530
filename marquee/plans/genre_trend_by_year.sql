WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)
SELECT g.genre, CAST(year(r.rated_at AT TIME ZONE 'UTC') AS INTEGER) AS rating_year,
       count(*) AS rating_count, avg(r.rating) AS rating_avg
FROM ratings r JOIN g ON g.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
