-- uses: name_totals
SELECT selection_id,
       name_totals.*,
       avg_players_per_day / nullif(sum(avg_players_per_day) OVER (PARTITION BY selection_id), 0)
           AS share
FROM dashboard_selections JOIN name_totals ON list_contains(picked_names, game_name)
