-- uses: checked_counts
SELECT appid,
       game_name,
       last(player_count ORDER BY fetched_at, seq) FILTER (reason IS NULL) AS current_players,
       max(fetched_at) FILTER (reason IS NULL) AS counted_at,
       max(player_count) FILTER (reason IS NULL) AS peak_players,
       last(reason IS NULL ORDER BY fetched_at, seq) AS last_poll_ok
FROM checked_counts LEFT JOIN game_information ON appid = game_id
GROUP BY appid, game_name
