-- uses: game_totals
WITH hours AS (
    SELECT publisher, sum(player_count)::BIGINT AS players
    FROM player_samples JOIN game_information USING (game_id)
    GROUP BY publisher, sample_date, sample_hour
)
SELECT publisher,
       count(*) AS games,
       count(t.total_players) AS sampled_games,
       coalesce(sum(t.total_players), 0)::BIGINT AS total_players,
       (SELECT max(players) FROM hours WHERE publisher = g.publisher) AS peak_players,
       first(game_id ORDER BY t.total_players DESC, game_id)
           FILTER (t.total_players IS NOT NULL) AS top_game_id
FROM game_information AS g LEFT JOIN game_totals AS t USING (game_id)
GROUP BY publisher
ORDER BY total_players DESC, publisher
