SELECT count(*) AS row_count FROM ratings WHERE rating IS NOT NULL
