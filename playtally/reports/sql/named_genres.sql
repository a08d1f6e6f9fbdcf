SELECT DISTINCT game_id, genre FROM game_genres WHERE genre IS NOT NULL
