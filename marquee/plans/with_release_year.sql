SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(title, '(?s)^.* \((\d{4})\)', 1), '') AS INTEGER), -1) AS release_year FROM movies
