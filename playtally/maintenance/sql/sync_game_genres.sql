-- uses: usable_details, listed_genres
WITH synced AS (
    SELECT appid AS game_id, last(seq ORDER BY fetched_at, seq) AS seq
    FROM usable_details SEMI JOIN game_information ON appid = game_id
    GROUP BY appid
), wanted AS (
    SELECT game_id, genre, genre_id AS hashed, fetched_at, seq, min(list_position) AS list_position
    FROM listed_genres SEMI JOIN synced USING (seq)
    GROUP BY ALL
), pairs AS (
    SELECT *,
           coalesce(genre_id, hashed) AS key,
           hashed IS NULL AND game_id IN (SELECT game_id FROM synced) AS is_deleted
    FROM (SELECT * FROM game_genres WHERE genre IS NOT NULL) FULL JOIN wanted USING (game_id, genre)
)
SELECT game_id, genre, key AS genre_id,
       CASE WHEN is_deleted THEN 'deleted'
            WHEN p.genre_id IS NOT NULL THEN 'kept'
            WHEN EXISTS (
                SELECT 1 FROM pairs AS o
                WHERE o.key = p.key AND NOT o.is_deleted
                  AND (o.genre_id IS NOT NULL
                       OR (o.fetched_at, o.seq, o.list_position)
                          < (p.fetched_at, p.seq, p.list_position))
            ) THEN 'collided'
            ELSE 'inserted'
       END AS outcome
FROM pairs AS p
