SELECT r.user_id, r.movie_id, r.rating, u.gender FROM ratings r JOIN users u ON u.user_id = r.user_id WHERE r.rating IS NOT NULL
