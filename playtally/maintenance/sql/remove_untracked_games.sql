WITH holdings AS (
    SELECT game_id, game_name,
           EXISTS (SELECT 1 FROM tracked_apps WHERE appid = g.game_id) AS is_kept,
           (SELECT count(*) FROM game_genres WHERE game_id = g.game_id) AS genres,
           (SELECT count(*) FROM player_samples WHERE game_id = g.game_id) AS samples,
           (SELECT coalesce(sum(player_count), 0)::BIGINT
            FROM player_samples WHERE game_id = g.game_id) AS players
    FROM game_information AS g
)
SELECT game_id, game_name, if(is_kept, 'kept', 'removed') AS outcome,
       if(is_kept, genres, 0) AS genres_left,
       if(is_kept, samples, 0) AS samples_left,
       if(is_kept, players, 0) AS players_left,
       if(is_kept, 0, genres) AS genres_archived,
       if(is_kept, 0, samples) AS samples_archived,
       if(is_kept, 0, players) AS players_archived
FROM holdings
