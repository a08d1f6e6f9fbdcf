-- The usable count of each app and UTC hour that arrived first.
-- uses: usable_counts
SELECT appid AS game_id, sample_date, sample_hour, arg_min(player_count, seq) AS player_count
FROM usable_counts
GROUP BY ALL
