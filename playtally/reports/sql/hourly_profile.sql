SELECT sample_hour, count(*) AS samples, avg(player_count) AS avg_players
FROM player_samples JOIN game_information USING (game_id)
GROUP BY sample_hour
ORDER BY sample_hour
