-- uses: timed_samples
SELECT game_id,
       game_name,
       arg_max(player_count, t) AS latest_players,
       max(player_count) FILTER (t > (SELECT max(t) - 24 FROM timed_samples)) AS peak_24h,
       max(player_count) AS peak_players,
       first(sample_date ORDER BY player_count DESC, t) AS peak_date,
       first(sample_hour ORDER BY player_count DESC, t) AS peak_hour,
       rank() OVER (ORDER BY max(player_count) DESC) AS place
FROM timed_samples JOIN game_information USING (game_id)
GROUP BY game_id, game_name
