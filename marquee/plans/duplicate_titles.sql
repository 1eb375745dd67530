WITH n AS (
  SELECT movie_id,
         lower(regexp_replace(regexp_replace(title, '\s+', ' ', 'g'), '^ | $', '', 'g'))
           AS norm_title
  FROM movies
)
SELECT norm_title, count(*) AS movie_count, list_sort(list(movie_id)) AS movie_ids
FROM n GROUP BY norm_title HAVING count(*) >= 2
