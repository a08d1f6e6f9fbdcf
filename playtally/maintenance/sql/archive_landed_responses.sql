WITH responses AS (
    SELECT *, timezone('UTC', landed_at)::DATE AS landing_date, count(*) AS copies
    FROM (SELECT 'details' AS origin, * FROM raw_details
          UNION ALL SELECT 'counts', * FROM raw_counts)
    GROUP BY ALL
), aged AS (
    SELECT *, landing_date > (SELECT max(landing_date) FROM responses) - 7 AS is_live FROM responses
)
SELECT origin, landing_date,
       sum(copies)::BIGINT AS rows_before,
       sum(if(is_live, copies, 0))::BIGINT AS live_rows,
       count(*) FILTER (NOT is_live) AS archived_rows,
       count(DISTINCT appid) AS apps,
       min(seq) AS first_seq,
       max(seq) AS last_seq,
       sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM aged
GROUP BY ALL
