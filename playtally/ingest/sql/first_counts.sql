-- The first usable count of each app and UTC hour.
-- uses: usable_counts
SELECT appid AS game_id, sample_date, sample_hour, player_count, fetched_at, seq
FROM usable_counts
QUALIFY row_number()
    OVER (PARTITION BY appid, sample_date, sample_hour ORDER BY fetched_at, seq) = 1
