SELECT movie_id, coalesce(TRY_CAST(nullif(regexp_extract(title, '(?s)^.* \((\d{4})\)', 1), '') AS INTEGER), -1) AS release_year, split_part(title, '(', 1) AS short_title,
       CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END AS genre_list
FROM movies
