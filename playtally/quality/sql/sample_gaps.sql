-- uses: timed_samples
WITH steps AS (
    SELECT game_id, t, lead(t) OVER (PARTITION BY game_id ORDER BY t) AS next_t FROM timed_samples
), missing AS (
    SELECT game_id, t + 1 AS gap_start, unnest(range(t + 1, next_t)) AS missing_t FROM steps
)
SELECT game_id,
       (TIMESTAMP '1970-01-01' + to_hours(gap_start))::DATE AS gap_date,
       hour(TIMESTAMP '1970-01-01' + to_hours(gap_start))::INTEGER AS gap_hour,
       count(*) AS missing_hours,
       count(*) FILTER (missing_t NOT IN (SELECT t FROM timed_samples)) AS idle_hours
FROM missing
GROUP BY game_id, gap_start
