WITH placed AS (
    SELECT sample_date, game_id, game_name,
           max(player_count) AS peak_players,
           row_number() OVER (PARTITION BY sample_date ORDER BY max(player_count) DESC, game_id)
               AS place
    FROM player_samples JOIN game_information USING (game_id)
    GROUP BY sample_date, game_id, game_name
)
SELECT today.sample_date,
       today.place::INTEGER AS place,
       today.game_id,
       today.game_name,
       today.peak_players,
       yesterday.place AS previous_place
FROM placed AS today
LEFT JOIN placed AS yesterday
  ON yesterday.game_id = today.game_id AND yesterday.sample_date = today.sample_date - 1
WHERE today.place <= 10
