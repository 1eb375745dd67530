WITH g AS (SELECT DISTINCT movie_id, title, genre
           FROM (SELECT movie_id, title, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)),
s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_avg
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
ranked AS (
  SELECT g.genre, g.movie_id, g.title, s.rating_count, s.rating_avg,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.rating_count DESC, g.movie_id) AS rank
  FROM g JOIN s ON s.movie_id = g.movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count, rating_avg
FROM ranked WHERE rank <= 10
