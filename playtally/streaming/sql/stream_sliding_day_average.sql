-- uses: usable_counts
SELECT appid,
       timezone('UTC', sample_date + to_hours(sample_hour // 6 * 6 - hours_back)) AS window_start,
       count(*) AS polls,
       avg(player_count) AS avg_players,
       max(player_count) AS peak_players
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM usable_counts)
WHERE epoch_us(landed_at) - epoch_us(fetched_at) <= 86400000000
GROUP BY ALL
