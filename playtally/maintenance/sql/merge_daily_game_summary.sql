-- uses: insert_hourly_samples
SELECT game_id,
       sample_date,
       count(*) AS samples,
       sum(player_count)::BIGINT AS total_players,
       max(player_count) AS peak_players,
       first(sample_hour ORDER BY player_count DESC, sample_hour) AS peak_hour
FROM (SELECT * FROM player_samples UNION ALL BY NAME SELECT * FROM insert_hourly_samples)
GROUP BY ALL
