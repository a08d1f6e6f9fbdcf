-- uses: usable_details, usable_counts
WITH known AS (
    SELECT game_id AS appid, NULL AS first_run FROM game_information
    UNION ALL
    SELECT appid, min((epoch_us(landed_at) + 3599999999) // 3600000000)
    FROM usable_details ANTI JOIN game_information ON appid = game_id
    GROUP BY appid
), claims AS (
    SELECT game_id, NULL AS run, timezone('UTC', sample_date + to_hours(sample_hour)) AS moment,
           NULL AS seq, player_count, 'moved' AS origin
    FROM player_samples
    UNION ALL
    SELECT appid, (epoch_us(landed_at) + 3599999999) // 3600000000 AS run, fetched_at,
           seq, player_count, 'added'
    FROM usable_counts JOIN known USING (appid)
    WHERE first_run IS NULL OR first_run <= run
)
SELECT game_id,
       timezone('Europe/Stockholm', moment)::DATE AS local_date,
       hour(timezone('Europe/Stockholm', moment))::INTEGER AS local_hour,
       player_count, origin
FROM claims
QUALIFY row_number()
    OVER (PARTITION BY game_id, local_date, local_hour ORDER BY run NULLS FIRST, moment, seq) = 1
