WITH middles AS (
    SELECT game_id, sample_hour, median(player_count::DOUBLE) AS usual
    FROM player_samples
    GROUP BY ALL
    HAVING count(*) >= 7
), spreads AS (
    SELECT game_id, sample_hour, usual, greatest(median(abs(player_count - usual)), 1) AS spread
    FROM player_samples JOIN middles USING (game_id, sample_hour)
    GROUP BY ALL
)
SELECT game_id, sample_date, sample_hour, player_count, usual, spread,
       (player_count - usual) / spread AS score
FROM player_samples JOIN spreads USING (game_id, sample_hour)
WHERE abs(score) > 6
