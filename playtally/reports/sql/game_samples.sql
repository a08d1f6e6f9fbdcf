SELECT game_id,
       sample_date,
       sample_hour,
       game_name,
       dayofweek(sample_date)::INTEGER AS weekday_number,
       dayname(sample_date) AS weekday_name,
       player_count
FROM player_samples JOIN game_information USING (game_id)
