SELECT m.movie_id, o.occupation_id, r.user_id, r.rating, u.gender, u.age_code, o.occupation,
       m.title, m.genres
FROM ratings r
JOIN users u ON u.user_id = r.user_id
JOIN occupations o ON o.occupation_id = u.occupation_id
JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rating IS NOT NULL
