SELECT isodow(CAST(rated_at AT TIME ZONE 'UTC' AS DATE)) AS weekday,
       CAST(hour(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS rating_count, avg(rating) AS rating_avg
FROM ratings WHERE rating IS NOT NULL
GROUP BY 1, 2
