-- uses: name_totals
SELECT *,
       sign(total_players) * ((2 * abs(total_players) + day_count) // (2 * day_count))
           AS avg_rounded,
       avg_players_per_day / nullif(sum(avg_players_per_day) OVER (), 0) AS share
FROM name_totals
ORDER BY game_name
