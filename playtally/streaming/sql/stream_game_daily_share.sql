-- uses: first_arrivals
WITH samples AS (
    SELECT * FROM player_samples
    UNION ALL BY NAME
    SELECT * FROM first_arrivals ANTI JOIN player_samples USING (game_id, sample_date, sample_hour)
), totals AS (
    SELECT game_name,
           sum(player_count)::BIGINT AS total_players,
           count(DISTINCT sample_date) AS day_count,
           total_players / day_count AS avg_players_per_day
    FROM samples JOIN game_information USING (game_id)
    WHERE game_name IS NOT NULL
    GROUP BY game_name
)
SELECT *, avg_players_per_day / nullif(sum(avg_players_per_day) OVER (), 0) AS share FROM totals
