WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre, coalesce(TRY_CAST(nullif(regexp_extract(title, '(?s)^.* \((\d{4})\)', 1), '') AS INTEGER), -1) AS release_year FROM movies)
SELECT 'genre' AS report, CAST(NULL AS INTEGER) AS release_year, genre, count(*) AS movie_count
FROM g GROUP BY genre
UNION ALL
SELECT 'year', coalesce(TRY_CAST(nullif(regexp_extract(title, '(?s)^.* \((\d{4})\)', 1), '') AS INTEGER), -1), CAST(NULL AS VARCHAR), count(*) FROM movies GROUP BY 2
UNION ALL
SELECT 'year_genre', release_year, genre, count(*) FROM g GROUP BY release_year, genre
