-- The samples that a full ingest adds, for stored and new games alike.
-- uses: first_counts, games_after_ingest
SELECT game_id, sample_date, sample_hour, player_count
FROM first_counts
SEMI JOIN games_after_ingest USING (game_id)
ANTI JOIN player_samples USING (game_id, sample_date, sample_hour)
