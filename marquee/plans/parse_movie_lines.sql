WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') AS blank
  FROM landing_lines WHERE file = 'movies.dat'
), p AS (
  SELECT line_id, blank, len(f) AS n, TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS movie_id, f[2] AS title, f[3] AS genres
  FROM l
), d AS (
  SELECT line_id, movie_id, title, genres FROM p
  WHERE NOT blank AND n >= 3 AND movie_id IS NOT NULL
)
SELECT * FROM d
