-- uses: usable_details
SELECT appid AS game_id, game_name, developer, publisher, release_date, price, genres
FROM usable_details
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, seq DESC) = 1
