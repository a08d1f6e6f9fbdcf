-- uses: usable_details
WITH sightings AS (
    SELECT appid AS game_id, game_name, publisher, price, fetched_at AS valid_from
    FROM usable_details
    QUALIFY seq = max(seq) OVER (PARTITION BY appid, fetched_at)
), changes AS (
    SELECT *
    FROM sightings
    WINDOW in_order AS (PARTITION BY game_id ORDER BY valid_from)
    QUALIFY game_name IS DISTINCT FROM lag(game_name) OVER in_order
         OR publisher IS DISTINCT FROM lag(publisher) OVER in_order
         OR price IS DISTINCT FROM lag(price) OVER in_order
)
SELECT game_id,
       (row_number() OVER in_order)::INTEGER AS version_no,
       game_name, publisher, price, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY game_id ORDER BY valid_from)
