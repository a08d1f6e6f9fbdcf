-- Every genre of every usable details response, with its key, reduced one hex digit at a time.
-- uses: usable_details
SELECT *,
       list_reduce(
           list_transform(
               string_split(sha256(game_id || ':' || genre), ''),
               lambda digit: ('0x' || digit)::BIGINT),
           lambda key, digit: (key * 16 + digit) % 1000000000) AS genre_id
FROM (
    SELECT seq, fetched_at, appid AS game_id,
           unnest(genres) AS genre, generate_subscripts(genres, 1) AS list_position
    FROM usable_details
)
