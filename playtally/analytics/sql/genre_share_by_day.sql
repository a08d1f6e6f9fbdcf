-- uses: named_genres
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS ways FROM named_genres
), days AS (
    SELECT sample_date, sum(player_count) AS all_players FROM player_samples GROUP BY ALL
)
SELECT sample_date,
       genre,
       sum(player_count)::BIGINT AS full_players,
       fsum(player_count / coalesce(ways, 1)) AS split_players,
       split_players / nullif(all_players, 0) AS share
FROM player_samples LEFT JOIN tags USING (game_id) JOIN days USING (sample_date)
GROUP BY sample_date, genre, all_players
