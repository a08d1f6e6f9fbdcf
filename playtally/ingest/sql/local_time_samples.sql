-- uses: usable_counts
SELECT appid,
       timezone('Europe/Stockholm', fetched_at)::DATE AS local_date,
       hour(timezone('Europe/Stockholm', fetched_at))::INTEGER AS local_hour,
       first(player_count ORDER BY fetched_at, seq) AS player_count,
       count(*) AS responses,
       count(DISTINCT (sample_date, sample_hour))::INTEGER AS utc_hours
FROM usable_counts
GROUP BY ALL
