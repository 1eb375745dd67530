SELECT * FROM ratings WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE age_code = 1)
