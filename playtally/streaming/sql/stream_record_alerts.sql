-- uses: usable_counts
SELECT seq, appid, fetched_at, player_count,
       greatest(
           stored_record,
           max(player_count) OVER (
               PARTITION BY appid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
       ) AS previous_record
FROM usable_counts
LEFT JOIN (
    SELECT game_id AS appid, max(player_count) AS stored_record FROM player_samples GROUP BY ALL
) USING (appid)
QUALIFY player_count > previous_record
