-- uses: timed_samples
WITH steps AS (
    SELECT *, lead(t) OVER series AS next_t, lead(player_count) OVER series AS next_count
    FROM timed_samples
    WINDOW series AS (PARTITION BY game_id ORDER BY t)
), missing AS (
    SELECT *, unnest(range(t + 1, next_t)) AS x FROM steps WHERE next_t - t <= 7
)
SELECT game_id, sample_date, sample_hour, player_count::DOUBLE AS players, false AS is_filled
FROM player_samples
UNION ALL
SELECT game_id,
       (TIMESTAMP '1970-01-01' + to_hours(x))::DATE,
       hour(TIMESTAMP '1970-01-01' + to_hours(x))::INTEGER,
       (player_count * (next_t - x) + next_count * (x - t)) / (next_t - t),
       true
FROM missing
