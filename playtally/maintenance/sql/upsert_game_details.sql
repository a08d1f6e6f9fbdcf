-- uses: latest_details
WITH latest AS (
    SELECT * EXCLUDE (genres) FROM latest_details
), different AS (
    SELECT * FROM latest EXCEPT SELECT * FROM game_information
)
SELECT *,
       CASE WHEN game_id NOT IN (SELECT game_id FROM game_information) THEN 'inserted'
            WHEN game_id IN (SELECT game_id FROM different) THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM latest
UNION ALL
SELECT *, 'unchanged' FROM game_information ANTI JOIN latest USING (game_id)
