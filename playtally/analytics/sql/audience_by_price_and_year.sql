-- uses: game_totals
SELECT CASE WHEN price <= 0 THEN 'free'
            WHEN price < 10 THEN 'under_10'
            WHEN price < 30 THEN 'under_30'
            ELSE 'from_30'
       END AS price_band,
       year(release_date)::INTEGER AS release_year,
       count(*) AS games,
       count(avg_players) AS sampled_games,
       avg(avg_players) AS mean_audience,
       median(avg_players) AS median_audience
FROM game_information LEFT JOIN game_totals USING (game_id)
GROUP BY ALL
