-- uses: first_counts
SELECT game_id, sample_date, sample_hour, player_count
FROM first_counts
SEMI JOIN game_information USING (game_id)
ANTI JOIN player_samples USING (game_id, sample_date, sample_hour)
