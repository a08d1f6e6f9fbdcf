WITH sampled AS (
    SELECT * FROM game_information SEMI JOIN player_samples USING (game_id)
), options AS (
    SELECT 'name' AS kind, game_name AS choice FROM sampled
    UNION
    SELECT 'genre', genre FROM game_genres JOIN sampled USING (game_id)
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY choice NULLS LAST) AS place, choice
FROM options
