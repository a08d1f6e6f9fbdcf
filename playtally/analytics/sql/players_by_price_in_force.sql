-- uses: usable_details, first_counts
WITH quotes AS (
    SELECT appid, fetched_at, arg_max(price, seq) AS price FROM usable_details GROUP BY ALL
), priced AS (
    SELECT appid, price, count(*) AS samples, avg(player_count) AS avg_players
    FROM first_counts AS c ASOF JOIN quotes AS q ON game_id = appid AND c.fetched_at >= q.fetched_at
    GROUP BY ALL
)
SELECT *,
       avg_players / nullif(first(avg_players) OVER (PARTITION BY appid ORDER BY price DESC), 0)
           AS lift
FROM priced
