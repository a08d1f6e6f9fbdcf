-- uses: new_game_details
SELECT appid AS game_id, game_name, developer, publisher, release_date, price FROM new_game_details
