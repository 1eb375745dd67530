SELECT rating, count(*) AS rating_count, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
