-- uses: checked_counts
WITH numbered AS (
    SELECT *,
           row_number() OVER in_order
               - row_number() OVER (PARTITION BY appid, reason IS NULL ORDER BY fetched_at, seq)
               AS streak,
           lead(fetched_at) OVER in_order AS next_at
    FROM checked_counts
    WINDOW in_order AS (PARTITION BY appid ORDER BY fetched_at, seq)
)
SELECT appid,
       first(seq ORDER BY fetched_at, seq) AS first_seq,
       min(fetched_at) AS started_at,
       max(fetched_at) AS ended_at,
       count(*) AS failures,
       last(next_at ORDER BY fetched_at, seq) AS recovered_at
FROM numbered
WHERE reason IS NOT NULL
GROUP BY appid, streak
HAVING failures >= 3
