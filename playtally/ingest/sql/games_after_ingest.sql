-- uses: insert_new_games
SELECT * FROM game_information UNION ALL BY NAME SELECT * FROM insert_new_games
