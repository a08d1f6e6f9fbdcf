WITH base AS (
    SELECT game_id, sample_date + 7 AS sample_date, sample_hour, player_count AS earlier
    FROM player_samples
), slots AS (
    SELECT sample_date, player_count AS later, earlier,
           count(player_count) OVER game > 0 AS plays_later,
           count(earlier) OVER game > 0 AS played_earlier
    FROM player_samples FULL JOIN base USING (game_id, sample_date, sample_hour)
    WINDOW game AS (PARTITION BY game_id, sample_date)
)
SELECT sample_date,
       sum(later)::BIGINT AS total_players,
       sum(earlier)::BIGINT AS base_players,
       count(later::BIGINT - earlier) AS matched_slots,
       coalesce(sum(later::BIGINT - earlier), 0)::BIGINT AS real_change,
       sum(if(played_earlier, 0, later))::BIGINT AS joined_players,
       sum(if(played_earlier AND earlier IS NULL, later, 0))::BIGINT AS gained_poll_players,
       sum(if(plays_later, 0, earlier))::BIGINT AS left_players,
       sum(if(plays_later AND later IS NULL, earlier, 0))::BIGINT AS missed_poll_players
FROM slots
GROUP BY sample_date
HAVING count(later) > 0 AND count(earlier) > 0
