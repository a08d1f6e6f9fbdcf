-- uses: timed_samples
SELECT game_id, sample_date, sample_hour,
       avg(player_count) OVER one_day AS avg_24h,
       avg(player_count) OVER one_week AS avg_7d,
       max(player_count) OVER one_week AS peak_7d,
       (count(*) OVER one_week)::INTEGER AS samples_7d
FROM timed_samples
WINDOW one_day AS (PARTITION BY game_id ORDER BY t RANGE 23 PRECEDING),
       one_week AS (PARTITION BY game_id ORDER BY t RANGE 167 PRECEDING)
