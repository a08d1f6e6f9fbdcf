-- uses: first_counts
WITH fresh AS (
    SELECT *, true AS replaced FROM first_counts SEMI JOIN game_information USING (game_id)
), reloaded AS (
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM player_samples ANTI JOIN fresh USING (sample_date)
)
SELECT sample_date,
       replaced,
       (SELECT count(*) FROM player_samples WHERE sample_date = r.sample_date) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT game_id) AS games_after,
       sum(player_count)::BIGINT AS players_after
FROM reloaded AS r
GROUP BY sample_date, replaced
