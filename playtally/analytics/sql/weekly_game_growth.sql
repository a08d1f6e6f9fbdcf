WITH weeks AS (
    SELECT game_id,
           date_trunc('week', sample_date)::DATE AS week_start,
           count(*) AS samples,
           avg(player_count) AS avg_players
    FROM player_samples
    GROUP BY ALL
)
SELECT this.*,
       earlier.avg_players AS previous_avg,
       this.avg_players / nullif(earlier.avg_players, 0) AS growth_factor
FROM weeks AS this
LEFT JOIN weeks AS earlier
  ON earlier.game_id = this.game_id AND earlier.week_start = this.week_start - 7
