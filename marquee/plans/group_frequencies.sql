WITH g AS (SELECT coalesce(TRY_CAST(nullif(regexp_extract(title, '(?s)^.* \((\d{4})\)', 1), '') AS INTEGER), -1) AS release_year, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies)
SELECT release_year, genre, count(*) AS frequency FROM g GROUP BY release_year, genre
