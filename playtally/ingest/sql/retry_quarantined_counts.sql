-- uses: usable_details, usable_counts, stream_ingest
WITH arrivals AS (
    SELECT appid, min(landed_at) AS known_from FROM usable_details GROUP BY appid
), taken AS (
    SELECT game_id, sample_date, sample_hour, true AS is_taken FROM player_samples
    UNION SELECT game_id, sample_date, sample_hour, true FROM stream_ingest
), quarantined AS (
    SELECT appid AS game_id, *
    FROM usable_counts LEFT JOIN arrivals USING (appid)
    WHERE appid NOT IN (SELECT game_id FROM game_information)
      AND (known_from IS NULL OR landed_at < known_from)
)
SELECT seq, game_id, sample_date, sample_hour, player_count,
       CASE WHEN known_from IS NULL THEN 'unknown_game'
            WHEN is_taken OR row_number() OVER slot > 1 THEN 'slot_taken'
            ELSE 'added'
       END AS outcome
FROM quarantined LEFT JOIN taken USING (game_id, sample_date, sample_hour)
WINDOW slot AS (PARTITION BY game_id, sample_date, sample_hour ORDER BY fetched_at, seq)
