WITH lists AS (
    SELECT game_id, list(genre ORDER BY genre_id) AS genres FROM game_genres GROUP BY game_id
), series AS (
    SELECT game_id, count(*) AS samples, sum(player_count)::BIGINT AS players,
           timezone('UTC', min(sample_date + to_hours(sample_hour))) AS first_sample_at,
           timezone('UTC', max(sample_date + to_hours(sample_hour))) AS last_sample_at
    FROM player_samples
    GROUP BY game_id
)
SELECT game_id, game_name, developer, publisher, release_date, price,
       coalesce(genres, []) AS genres,
       coalesce(samples, 0) AS sample_count,
       coalesce(players, 0) AS total_players,
       first_sample_at, last_sample_at
FROM game_information LEFT JOIN lists USING (game_id) LEFT JOIN series USING (game_id)
