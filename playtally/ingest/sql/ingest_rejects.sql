-- uses: checked_counts, usable_details
SELECT 'details' AS origin, seq, appid, reason FROM checked_details WHERE reason IS NOT NULL
UNION ALL
SELECT 'counts', seq, appid, coalesce(reason, 'unknown_game')
FROM checked_counts
WHERE reason IS NOT NULL
   OR appid NOT IN (SELECT game_id FROM game_information UNION SELECT appid FROM usable_details)
