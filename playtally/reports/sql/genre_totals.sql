-- uses: named_genres
SELECT genre,
       sum(player_count)::BIGINT AS total_players,
       row_number() OVER (ORDER BY sum(player_count) DESC, genre)::INTEGER AS place
FROM named_genres JOIN game_information USING (game_id) JOIN player_samples USING (game_id)
GROUP BY genre
ORDER BY place
