SELECT game_id, sum(player_count)::BIGINT AS total_players, avg(player_count) AS avg_players
FROM player_samples
GROUP BY game_id
