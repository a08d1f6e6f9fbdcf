-- uses: usable_details
SELECT seq, appid, game_name, developer, publisher, release_date, price,
       len(list_distinct(genres))::INTEGER AS genre_count
FROM usable_details
