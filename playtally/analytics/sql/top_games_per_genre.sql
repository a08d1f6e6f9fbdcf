-- uses: named_genres, game_totals
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY total_players DESC, game_id)::INTEGER
           AS place,
       game_id,
       game_name,
       total_players,
       total_players / nullif(sum(total_players) OVER (PARTITION BY genre), 0) AS genre_share
FROM named_genres JOIN game_totals USING (game_id) JOIN game_information USING (game_id)
QUALIFY place <= 5
