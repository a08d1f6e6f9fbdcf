-- uses: usable_details, usable_counts
WITH known AS (
    SELECT game_id, game_name, '-infinity'::TIMESTAMPTZ AS known_from FROM game_information
    UNION ALL
    SELECT appid, first(game_name ORDER BY landed_at, seq), min(landed_at)
    FROM usable_details ANTI JOIN game_information ON appid = game_id
    GROUP BY appid
)
SELECT game_id, sample_date, sample_hour,
       first(player_count ORDER BY landed_at, seq) AS player_count,
       game_name
FROM usable_counts
JOIN known ON appid = game_id AND known_from <= landed_at
ANTI JOIN player_samples USING (game_id, sample_date, sample_hour)
GROUP BY ALL
