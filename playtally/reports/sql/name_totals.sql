SELECT game_name,
       sum(player_count)::BIGINT AS total_players,
       count(DISTINCT sample_date) AS day_count,
       total_players / day_count AS avg_players_per_day
FROM player_samples JOIN game_information USING (game_id)
WHERE game_name IS NOT NULL
GROUP BY game_name
