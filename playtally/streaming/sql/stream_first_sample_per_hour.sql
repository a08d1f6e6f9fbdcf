-- uses: first_counts
SELECT game_id AS appid,
       timezone('UTC', sample_date + to_hours(sample_hour)) AS window_start,
       seq,
       player_count
FROM first_counts
