-- uses: insert_new_genres
SELECT * FROM game_genres UNION ALL BY NAME SELECT * FROM insert_new_genres
