WITH failures AS (
    SELECT *
    FROM (SELECT 'details' AS origin, * FROM raw_details UNION SELECT 'counts', * FROM raw_counts)
    WHERE status IS NULL OR status >= 400
), spaced AS (
    SELECT *,
           epoch_us(fetched_at) - lag(epoch_us(fetched_at))
               OVER (PARTITION BY origin, appid ORDER BY fetched_at, seq) AS pause
    FROM failures
), numbered AS (
    SELECT *,
           count(*) FILTER (pause > 5400000000)
               OVER (PARTITION BY origin, appid ORDER BY fetched_at, seq) AS incident
    FROM spaced
)
SELECT origin,
       appid,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled
FROM numbered
GROUP BY origin, appid, incident
