SELECT genre_id, genre, game_id, sample_date, sample_hour, player_count
FROM player_samples JOIN game_genres USING (game_id) SEMI JOIN game_information USING (game_id)
ORDER BY genre NULLS LAST, sample_date, sample_hour, genre_id
