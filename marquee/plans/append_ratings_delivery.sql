WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') AS blank
  FROM landing_lines WHERE file = 'ratings.dat'
), p AS (
  SELECT line_id, blank, len(f) AS n, TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id, TRY_CAST(nullif(regexp_extract(f[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS movie_id,
         TRY_CAST(nullif(regexp_extract(f[3], '^\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) AS rating, TRY_CAST(nullif(regexp_extract(f[4], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS epoch
  FROM l
), d AS (
  SELECT line_id, user_id, movie_id, rating, to_timestamp(epoch) AS rated_at FROM p
  WHERE NOT blank AND n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IS NOT NULL AND epoch IS NOT NULL
), fresh AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at FROM d
)
SELECT user_id, movie_id, rating, rated_at FROM ratings
UNION ALL
SELECT * FROM fresh x
WHERE NOT EXISTS (
  SELECT 1 FROM ratings r
  WHERE r.user_id IS NOT DISTINCT FROM x.user_id AND r.movie_id IS NOT DISTINCT FROM x.movie_id
    AND r.rating IS NOT DISTINCT FROM x.rating AND r.rated_at IS NOT DISTINCT FROM x.rated_at
)
