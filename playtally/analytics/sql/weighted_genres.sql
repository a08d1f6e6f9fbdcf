-- uses: named_genres, game_totals
SELECT game_id, genre, coalesce(total_players, 0) AS weight
FROM named_genres LEFT JOIN game_totals USING (game_id)
