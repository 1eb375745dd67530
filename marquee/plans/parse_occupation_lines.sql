WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') AS blank
  FROM landing_lines WHERE file = 'occupations.dat'
), p AS (
  SELECT line_id, blank, len(f) AS n, TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) AS occupation_id, f[2] AS occupation
  FROM l
), d AS (
  SELECT line_id, occupation_id, occupation FROM p
  WHERE NOT blank AND n >= 2 AND occupation_id IS NOT NULL
)
SELECT * FROM d
