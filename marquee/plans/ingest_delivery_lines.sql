WITH c AS (
  SELECT line_id, file, line, string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$') AS blank,
         CASE file WHEN 'users.dat' THEN 5 WHEN 'movies.dat' THEN 3
                   WHEN 'ratings.dat' THEN 4 WHEN 'occupations.dat' THEN 2 END AS need
  FROM landing_lines
), v AS (
  SELECT line_id, file, line, blank,
         CASE WHEN need IS NULL THEN 'unknown_file'
              WHEN len(f) < need THEN 'too_few_fields'
              WHEN file = 'users.dat' AND (TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL OR TRY_CAST(nullif(regexp_extract(f[3], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL
                                           OR TRY_CAST(nullif(regexp_extract(f[4], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL) THEN 'bad_number'
              WHEN file = 'movies.dat' AND TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN 'bad_number'
              WHEN file = 'ratings.dat' AND (TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL OR TRY_CAST(nullif(regexp_extract(f[2], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL
                                             OR TRY_CAST(nullif(regexp_extract(f[3], '^\s*([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS DOUBLE) IS NULL OR TRY_CAST(nullif(regexp_extract(f[4], '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL)
                THEN 'bad_number'
              WHEN file = 'occupations.dat' AND TRY_CAST(nullif(regexp_extract(f[1], '^\s*(-?[0-9]+)\s*$', 1), '') AS INTEGER) IS NULL THEN 'bad_number'
         END AS reason
  FROM c
)
SELECT file, count(*) AS line_count,
       count(*) FILTER (WHERE blank) AS blank_count,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS accepted_count,
       count(*) FILTER (WHERE NOT blank AND reason IS NOT NULL) AS rejected_count
FROM v GROUP BY file
