-- uses: checked_details, checked_counts
WITH details AS (
    SELECT *, (epoch_us(landed_at) + 3599999999) // 3600000000 AS run FROM checked_details
), counts AS (
    SELECT *, (epoch_us(landed_at) + 3599999999) // 3600000000 AS run FROM checked_counts
), added_games AS (
    SELECT appid, run, seq
    FROM details ANTI JOIN game_information ON appid = game_id
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY run, fetched_at, seq) = 1
), admitted AS (
    SELECT appid AS game_id, *
    FROM counts AS c
    WHERE reason IS NULL
      AND (appid IN (SELECT game_id FROM game_information)
           OR EXISTS (SELECT 1 FROM added_games AS g WHERE g.appid = c.appid AND g.run <= c.run))
), added_samples AS (
    SELECT seq
    FROM admitted ANTI JOIN player_samples USING (game_id, sample_date, sample_hour)
    QUALIFY row_number()
        OVER (PARTITION BY appid, sample_date, sample_hour ORDER BY run, fetched_at, seq) = 1
), fates AS (
    SELECT run,
           NULL AS player_count,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN seq IN (SELECT seq FROM added_games) THEN 'game'
                ELSE 'skipped'
           END AS fate
    FROM details
    UNION ALL
    SELECT run,
           player_count,
           CASE WHEN seq NOT IN (SELECT seq FROM admitted) THEN 'rejected'
                WHEN seq IN (SELECT seq FROM added_samples) THEN 'sample'
                ELSE 'skipped'
           END
    FROM counts
)
SELECT to_timestamp(run * 3600) AS run_at,
       count(fate) AS responses,
       count(*) FILTER (fate = 'game') AS games_added,
       count(*) FILTER (fate = 'sample') AS samples_added,
       coalesce(sum(player_count) FILTER (fate = 'sample'), 0)::BIGINT AS players_added,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'skipped') AS skipped
FROM (SELECT unnest(generate_series(min(run), max(run))) AS run FROM fates)
LEFT JOIN fates USING (run)
GROUP BY run
