-- Each details response once, with its game's columns and the reason why it is unusable, if it is.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
    FROM (SELECT DISTINCT * FROM raw_details)
), entries AS (
    SELECT *, json_extract(doc, '$."' || appid || '"') AS entry FROM parsed
), fields AS (
    SELECT *,
           coalesce(json_extract_string(entry, '$.data.developers[*]'), []) AS developers,
           coalesce(json_extract_string(entry, '$.data.publishers[*]'), []) AS publishers,
           coalesce(json_extract_string(entry, '$.data.genres[*].description'), []) AS descriptions,
           coalesce(json_extract_string(entry, '$.data.price_overview.final'), '0') AS cents,
           json_extract_string(entry, '$.data.release_date.date') AS released
    FROM entries
)
SELECT seq, appid, fetched_at, landed_at, status,
       json_extract_string(entry, '$.data.name') AS game_name,
       coalesce(array_to_string(developers, ', '), '') AS developer,
       coalesce(array_to_string(publishers, ', '), '') AS publisher,
       CASE WHEN regexp_full_match(released, ' *[0-9]{1,2} +[A-Za-z]{3}, +[0-9]{4} *')
            THEN try_strptime(released, '%d %b, %Y')::DATE
       END AS release_date,
       try_cast(try_cast(cents AS BIGINT) * 0.01 AS DECIMAL(6, 2)) AS price,
       list_filter(descriptions, lambda genre: genre IS NOT NULL) AS genres,
       developers || publishers AS studios,
       CASE WHEN status IS NULL OR status >= 400 THEN 'fetch_failed'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_extract(entry, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'not_found'
            WHEN coalesce(len(json_keys(entry, '$.data')), 0) = 0 THEN 'empty_details'
            WHEN price IS NULL THEN 'out_of_range'
       END AS reason
FROM fields
