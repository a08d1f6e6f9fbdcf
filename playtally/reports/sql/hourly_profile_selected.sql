WITH chosen AS (
    SELECT selection_id, game_id
    FROM dashboard_selections
    JOIN game_information
      ON picked_names IS NULL
      OR list_contains(picked_names, game_name)
      OR (game_name IS NULL AND list_count(picked_names) < len(picked_names))
)
SELECT selection_id, sample_hour, count(*) AS samples, avg(player_count) AS avg_players
FROM chosen JOIN player_samples USING (game_id)
GROUP BY ALL
