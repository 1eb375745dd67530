SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
       CASE WHEN u.user_id IS NULL AND m.movie_id IS NULL THEN 'both'
            WHEN u.user_id IS NULL THEN 'user' ELSE 'movie' END AS missing
FROM ratings r
LEFT JOIN users u ON u.user_id = r.user_id
LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL
