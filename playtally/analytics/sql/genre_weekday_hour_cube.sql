-- uses: named_genres
WITH samples AS (
    SELECT *, isodow(sample_date)::INTEGER AS weekday_position
    FROM player_samples SEMI JOIN game_information USING (game_id)
), tagged AS (
    SELECT * FROM samples JOIN named_genres USING (game_id)
    UNION ALL BY NAME
    SELECT * FROM samples
)
SELECT (if(genre IS NULL, 4, 0) + grouping(weekday_position, sample_hour))::INTEGER AS rolled_up,
       genre, weekday_position, sample_hour,
       count(*) AS samples,
       count(DISTINCT game_id) AS games,
       sum(player_count)::BIGINT AS total_players,
       avg(player_count) AS avg_players
FROM tagged
GROUP BY genre, CUBE (weekday_position, sample_hour)
