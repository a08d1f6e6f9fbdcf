-- uses: weighted_genres
WITH pairs AS (
    SELECT a.genre AS genre_a, b.genre AS genre_b,
           count(*) AS shared_games, sum(a.weight)::BIGINT AS shared_players
    FROM weighted_genres AS a JOIN weighted_genres AS b ON a.game_id = b.game_id
    WHERE a.genre < b.genre
    GROUP BY ALL
), either AS (
    SELECT DISTINCT pairs.*, game_id, weight
    FROM pairs JOIN weighted_genres ON genre IN (genre_a, genre_b)
)
SELECT genre_a, genre_b, shared_games, shared_players,
       shared_games / count(*) AS game_overlap,
       shared_players / nullif(sum(weight), 0) AS player_overlap
FROM either
GROUP BY genre_a, genre_b, shared_games, shared_players
