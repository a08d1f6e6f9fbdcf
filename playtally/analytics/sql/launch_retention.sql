WITH weeks AS (
    SELECT game_id,
           date_trunc('month', release_date)::DATE AS release_month,
           ((sample_date - release_date) // 7)::INTEGER AS week_no,
           avg(player_count) AS audience
    FROM player_samples JOIN game_information USING (game_id)
    WHERE sample_date >= release_date
    GROUP BY ALL
), launches AS (
    SELECT game_id, audience AS at_launch FROM weeks WHERE week_no = 0 AND audience > 0
)
SELECT release_month, week_no, count(*) AS games, avg(audience / at_launch) AS mean_retention
FROM weeks JOIN launches USING (game_id)
GROUP BY ALL
