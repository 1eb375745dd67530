WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') AS blank
  FROM landing_lines WHERE file = 'users.dat'
), p AS (
  SELECT line_id, blank, len(f) AS n, TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS user_id, f[2] AS gender,
         TRY_CAST(nullif(regexp_extract(f[3], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) AS age_code, TRY_CAST(nullif(regexp_extract(f[4], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) AS occupation_id,
         nullif(f[5], '') AS zip_code
  FROM l
), d AS (
  SELECT line_id, user_id, gender, age_code, occupation_id, zip_code FROM p
  WHERE NOT blank AND n >= 5 AND user_id IS NOT NULL AND age_code IS NOT NULL
    AND occupation_id IS NOT NULL
)
SELECT * FROM d
