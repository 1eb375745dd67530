WITH r AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month FROM ratings WHERE rating IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM r GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM r JOIN c USING (user_id) JOIN n USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
