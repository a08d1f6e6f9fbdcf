-- Lists every subset of every game's genres.
-- uses: weighted_genres
WITH RECURSIVE subsets AS (
    SELECT game_id, weight, [genre] AS genres FROM weighted_genres
    UNION ALL
    SELECT game_id, weight, list_append(genres, genre)
    FROM subsets JOIN named_genres USING (game_id)
    WHERE genre > genres[-1]
)
SELECT genres, len(genres)::INTEGER AS set_size, count(*) AS games,
       sum(weight)::BIGINT AS total_players
FROM subsets
WHERE len(genres) >= 2
GROUP BY genres
HAVING games >= 2 AND 100 * games >= (SELECT count(DISTINCT game_id) FROM named_genres)
