-- uses: usable_details
WITH fresh AS (
    SELECT seq, appid, fetched_at AS changed_at, price AS new_price
    FROM usable_details
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY appid ORDER BY seq)
)
SELECT seq, appid, changed_at,
       coalesce(lag(new_price) OVER (PARTITION BY appid ORDER BY seq), price) AS old_price,
       new_price
FROM fresh LEFT JOIN game_information ON appid = game_id
QUALIFY old_price <> new_price
