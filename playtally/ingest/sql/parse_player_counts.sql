-- uses: usable_counts
SELECT seq, appid, sample_date, sample_hour, player_count FROM usable_counts
