SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS rating_date, count(*) AS rating_count,
       avg(rating) AS rating_avg
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
