-- uses: listed_genres
WITH seen AS (
    SELECT genre_id, game_id, genre FROM listed_genres
    EXCEPT
    SELECT genre_id, game_id, genre FROM game_genres
)
SELECT *, count(*) OVER (PARTITION BY genre_id) AS pairs
FROM (
    SELECT genre_id, game_id, genre, true AS is_stored FROM game_genres
    UNION ALL
    SELECT *, false FROM seen
)
QUALIFY pairs > 1
