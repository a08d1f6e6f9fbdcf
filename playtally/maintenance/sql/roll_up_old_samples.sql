WITH aged AS (
    SELECT *, sample_date > (SELECT max(sample_date) FROM player_samples) - 14 AS is_kept
    FROM player_samples
), entries AS (
    SELECT 'sample' AS grain, game_id, sample_date AS period_start, sample_hour, player_count
    FROM aged WHERE is_kept
    UNION ALL
    SELECT 'day', game_id, sample_date, NULL, player_count FROM aged WHERE NOT is_kept
    UNION ALL
    SELECT 'month_hour', game_id, date_trunc('month', sample_date)::DATE, sample_hour, player_count
    FROM aged WHERE NOT is_kept
)
SELECT grain, game_id, period_start, sample_hour,
       count(*) AS samples,
       sum(player_count)::BIGINT AS total_players,
       max(player_count) AS peak_players
FROM entries
GROUP BY ALL
