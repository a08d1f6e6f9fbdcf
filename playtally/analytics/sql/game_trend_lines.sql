WITH points AS (
    SELECT game_id,
           sample_date - min(sample_date) OVER (PARTITION BY game_id) AS x,
           sum(player_count) / count(*) AS y
    FROM player_samples
    GROUP BY game_id, sample_date
), lines AS (
    SELECT game_id,
           count(*) AS day_count,
           regr_slope(y, x) AS a,
           regr_intercept(y, x) AS b,
           CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r2
    FROM points
    GROUP BY game_id
)
SELECT game_id,
       day_count,
       if(abs(a) <= 1e-9, 0, a) AS slope,
       if(abs(b) <= 1e-9, 0, b) AS intercept,
       if(abs(r2) <= 1e-9, 0, r2) AS r_squared
FROM lines
WHERE day_count >= 7
