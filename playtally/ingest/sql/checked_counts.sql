-- Each count response once, with its UTC slot and the reason why it is unusable, if it is.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM (SELECT DISTINCT * FROM raw_counts)
), spelled AS (
    SELECT *, json_extract(doc, '$.response.player_count')::VARCHAR AS number FROM parsed
)
SELECT seq, appid, fetched_at, landed_at, status,
       timezone('UTC', fetched_at)::DATE AS sample_date,
       hour(timezone('UTC', fetched_at))::INTEGER AS sample_hour,
       try_cast(number AS INTEGER) AS player_count,
       CASE WHEN status IS NULL OR status >= 400 THEN 'fetch_failed'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN number IS NULL OR NOT regexp_full_match(number, '-?[0-9]+') THEN 'no_count'
            WHEN player_count IS NULL THEN 'out_of_range'
       END AS reason
FROM spelled
