WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
e AS (SELECT max(epoch_us(rated_at)) AS end_us FROM r),
l AS (SELECT user_id, max(rated_at) AS last_rated_at FROM r GROUP BY user_id)
SELECT user_id, last_rated_at,
       CAST(floor(((SELECT end_us FROM e) - epoch_us(last_rated_at)) / 86400000000.0) AS BIGINT)
         AS days_silent,
       floor(((SELECT end_us FROM e) - epoch_us(last_rated_at)) / 86400000000.0) > 90 AS churned
FROM l
