-- The first usable details of each app that is not stored.
-- uses: usable_details
SELECT *
FROM usable_details ANTI JOIN game_information ON appid = game_id
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, seq) = 1
