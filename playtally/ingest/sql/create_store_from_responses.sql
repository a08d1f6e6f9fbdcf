-- uses: first_counts, usable_details
SELECT game_id, sample_date, sample_hour, player_count, game_name
FROM first_counts
JOIN (
    SELECT appid AS game_id, first(game_name ORDER BY fetched_at, seq) AS game_name
    FROM usable_details
    GROUP BY appid
) USING (game_id)
