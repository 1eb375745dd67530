WITH r AS (
  SELECT movie_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS rating_date, arrived_at, rating
  FROM rating_feed WHERE rating IS NOT NULL
), v AS (
  SELECT DISTINCT movie_id, rating_date, arrived_at FROM r
)
SELECT v.movie_id, v.rating_date, v.arrived_at AS known_from,
       lead(v.arrived_at) OVER (PARTITION BY v.movie_id, v.rating_date ORDER BY v.arrived_at) AS known_until,
       count(*) AS rating_count, avg(r.rating) AS rating_avg
FROM v JOIN r ON r.movie_id = v.movie_id AND r.rating_date = v.rating_date AND r.arrived_at <= v.arrived_at
GROUP BY v.movie_id, v.rating_date, v.arrived_at
