-- uses: first_arrivals, named_genres
SELECT genre,
       timezone('UTC', sample_date + to_hours(sample_hour)) AS window_start,
       count(*) AS games,
       sum(player_count)::BIGINT AS total_players
FROM first_arrivals JOIN named_genres USING (game_id)
GROUP BY ALL
