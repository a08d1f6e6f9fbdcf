WITH weights AS (
    SELECT sample_date, game_id, sum(player_count) AS x
    FROM player_samples
    GROUP BY ALL
    HAVING x > 0
), sorted AS (
    SELECT *,
           row_number() OVER (PARTITION BY sample_date ORDER BY x, game_id) AS i,
           sum(x) OVER (PARTITION BY sample_date ORDER BY x DESC, game_id DESC) AS from_top,
           count(*) OVER (PARTITION BY sample_date) AS n,
           sum(x) OVER (PARTITION BY sample_date) AS total
    FROM weights
)
SELECT sample_date,
       n AS games,
       total::BIGINT AS total_players,
       sum(x) FILTER (i > n - 10) / total AS top_ten_share,
       min(n - i + 1) FILTER (10 * from_top >= 9 * total) AS games_for_90_percent,
       sum((2 * i - n - 1) * x) / (n * total) AS gini
FROM sorted
GROUP BY sample_date, n, total
