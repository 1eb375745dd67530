SELECT * FROM users u
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.rating IS NOT NULL)
