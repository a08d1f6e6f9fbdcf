-- uses: games_after_ingest, genres_after_ingest, samples_after_ingest
SELECT g.*,
       (SELECT count(*) FROM genres_after_ingest WHERE game_id = g.game_id) AS genre_count,
       (SELECT count(*) FROM samples_after_ingest WHERE game_id = g.game_id) AS sample_count,
       (SELECT coalesce(sum(player_count), 0)::BIGINT
        FROM samples_after_ingest WHERE game_id = g.game_id) AS total_players
FROM games_after_ingest AS g
