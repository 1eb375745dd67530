SELECT movie_id AS id, title AS name, genres AS genre_list FROM movies
