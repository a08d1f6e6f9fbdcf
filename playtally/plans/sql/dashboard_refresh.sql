-- uses: games_after_ingest, genres_after_ingest, samples_after_ingest
WITH samples AS (
    SELECT * FROM samples_after_ingest JOIN games_after_ingest USING (game_id)
)
SELECT 'hour' AS report, sample_hour::VARCHAR AS label, avg(player_count) AS figure
FROM samples
GROUP BY sample_hour
UNION ALL
SELECT 'game', game_name, sum(player_count) / count(DISTINCT sample_date)
FROM samples
WHERE game_name IS NOT NULL
GROUP BY game_name
UNION ALL
SELECT 'weekday', weekday_name, sum(player_count) / count(DISTINCT sample_date)
FROM (SELECT dayname(make_date(2024, 1, day)) AS weekday_name FROM range(1, 8) AS days(day))
LEFT JOIN samples ON dayname(sample_date) = weekday_name
GROUP BY weekday_name
UNION ALL
SELECT 'genre', genre, sum(player_count)
FROM samples JOIN (SELECT DISTINCT game_id, genre FROM genres_after_ingest) USING (game_id)
WHERE genre IS NOT NULL
GROUP BY genre
