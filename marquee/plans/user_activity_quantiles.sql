WITH c AS (SELECT user_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY user_id),
o AS (SELECT n, row_number() OVER (ORDER BY n) AS rn, count(*) OVER () AS total FROM c)
SELECT count(*) AS user_count,
       min(CASE WHEN rn * 100 >= total * 50 THEN n END) AS p50,
       min(CASE WHEN rn * 100 >= total * 90 THEN n END) AS p90,
       min(CASE WHEN rn * 100 >= total * 99 THEN n END) AS p99,
       max(n) AS max_count
FROM o
