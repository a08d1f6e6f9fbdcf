-- uses: usable_counts, listed_genres
WITH games AS (
    SELECT unnest(['stored', 'appended']) AS stage, game_id FROM game_information
    UNION ALL
    SELECT 'appended', appid FROM usable_details
), genres AS (
    SELECT unnest(['stored', 'appended']) AS stage, genre_id, game_id FROM game_genres
    UNION ALL
    SELECT 'appended', genre_id, game_id FROM listed_genres
), samples AS (
    SELECT unnest(['stored', 'appended']) AS stage, game_id, sample_date, sample_hour
    FROM player_samples
    UNION ALL
    SELECT 'appended', appid, sample_date, sample_hour FROM usable_counts
), checked AS (
    SELECT stage, 'game_key' AS rule_name, count(*) AS held, count(*) - 1 AS bad
    FROM games GROUP BY stage, game_id
    UNION ALL
    SELECT stage, 'genre_key', count(*), count(*) - 1 FROM genres GROUP BY stage, genre_id
    UNION ALL
    SELECT stage, 'sample_key', count(*), count(*) - 1
    FROM samples GROUP BY stage, game_id, sample_date, sample_hour
    UNION ALL
    SELECT stage, 'genre_game', count(*), count(*) - count(is_found)
    FROM genres LEFT JOIN (SELECT DISTINCT *, true AS is_found FROM games) USING (stage, game_id)
    GROUP BY stage, game_id
    UNION ALL
    SELECT stage, 'sample_game', count(*), count(*) - count(is_found)
    FROM samples LEFT JOIN (SELECT DISTINCT *, true AS is_found FROM games) USING (stage, game_id)
    GROUP BY stage, game_id
), rules AS (
    SELECT stage,
           unnest(['game_key', 'genre_key', 'sample_key', 'genre_game', 'sample_game']) AS rule_name
    FROM (VALUES ('stored'), ('appended')) AS stages(stage)
)
SELECT stage,
       rule_name,
       coalesce(sum(held), 0)::BIGINT AS rows_checked,
       count(*) FILTER (bad > 0) AS bad_keys,
       coalesce(sum(bad), 0)::BIGINT AS bad_rows
FROM rules LEFT JOIN checked USING (stage, rule_name)
GROUP BY ALL
