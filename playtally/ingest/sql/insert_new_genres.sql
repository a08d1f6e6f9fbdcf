-- uses: new_game_details, listed_genres
SELECT genre_id, game_id, genre
FROM listed_genres SEMI JOIN new_game_details USING (seq) ANTI JOIN game_genres USING (genre_id)
QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY fetched_at, seq, list_position) = 1
