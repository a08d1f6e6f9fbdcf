WITH week AS (
    -- 1 January 2024 was a Monday.
    SELECT day::INTEGER AS weekday_position, dayname(make_date(2024, 1, day)) AS weekday_name
    FROM range(1, 8) AS days(day)
), observed AS (
    SELECT isodow(sample_date)::INTEGER AS weekday_position,
           sum(player_count)::BIGINT AS total_players,
           count(DISTINCT sample_date) AS day_count
    FROM player_samples JOIN game_information USING (game_id)
    GROUP BY ALL
)
SELECT *,
       total_players / day_count AS avg_players_per_day,
       (sign(total_players) * ((200 * abs(total_players) + day_count) // (2 * day_count)) * 0.01)
           ::DECIMAL(20, 2) AS avg_rounded
FROM week LEFT JOIN observed USING (weekday_position)
ORDER BY weekday_position
