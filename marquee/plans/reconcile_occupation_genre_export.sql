WITH g AS (SELECT movie_id, unnest(CASE WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END) AS genre FROM movies),
e AS (SELECT occupation AS occ, genre AS mytype, count(*) AS expected_count
      FROM ratings JOIN users USING (user_id) JOIN occupations USING (occupation_id) JOIN g USING (movie_id)
      WHERE rating IS NOT NULL GROUP BY ALL)
SELECT occ, mytype, expected_count, count(s.found) AS stored_rows,
       count(*) FILTER (WHERE nums = expected_count) AS correct_rows,
       CASE WHEN expected_count IS NULL THEN 'unexpected' WHEN count(s.found) = 0 THEN 'missing'
            WHEN count(s.found) > 1 THEN 'repeated' WHEN any_value(nums) IS DISTINCT FROM expected_count THEN 'stale'
            ELSE 'ok' END AS status
FROM e FULL JOIN (SELECT *, 1 AS found FROM tally_sink) s USING (occ, mytype)
GROUP BY occ, mytype, expected_count
