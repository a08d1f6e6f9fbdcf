-- uses: timed_samples
WITH ids AS (
    SELECT appid FROM tracked_apps WHERE appid IS NOT NULL
    UNION
    SELECT game_id FROM game_information
), figures AS (
    SELECT appid,
           (SELECT count(*) FROM tracked_apps WHERE appid = ids.appid) AS entries,
           count(t) AS samples,
           count(t) / (max(t) - min(t) + 1) AS coverage,
           (SELECT max(t) FROM timed_samples) - max(t) AS hours_silent
    FROM ids LEFT JOIN timed_samples ON appid = game_id
    GROUP BY appid
)
SELECT *,
       CASE WHEN appid NOT IN (SELECT game_id FROM game_information) THEN 'not_stored'
            WHEN entries = 0 THEN 'not_tracked'
            WHEN samples = 0 THEN 'no_samples'
            WHEN hours_silent > 24 THEN 'stale'
            ELSE 'ok'
       END AS finding
FROM figures
