SELECT origin,
       timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       count(DISTINCT seq) AS requests,
       count(DISTINCT appid) AS apps,
       count(*) - requests AS redelivered,
       count(DISTINCT seq) FILTER (status IS NULL) AS transport_errors,
       count(DISTINCT seq) FILTER (status >= 400) AS http_errors,
       count(DISTINCT seq) FILTER (status = 429) AS throttled,
       count(DISTINCT seq) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS late,
       (transport_errors + http_errors) / requests AS error_rate
FROM (SELECT 'details' AS origin, * FROM raw_details UNION ALL SELECT 'counts', * FROM raw_counts)
GROUP BY origin, hour_start
