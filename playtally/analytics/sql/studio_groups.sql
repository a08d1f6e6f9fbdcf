-- uses: usable_details, game_totals
WITH RECURSIVE credits AS (
    SELECT DISTINCT *
    FROM (SELECT appid AS game_id, unnest(studios) AS studio FROM usable_details)
    WHERE studio <> ''
), links AS (
    SELECT DISTINCT a.studio, b.studio AS partner
    FROM credits AS a JOIN credits AS b USING (game_id)
), reached AS (
    SELECT studio AS origin, studio FROM credits
    UNION
    SELECT origin, partner FROM reached JOIN links USING (studio) WHERE partner > origin
), members AS (
    SELECT studio, min(origin) AS group_name FROM reached GROUP BY studio
), group_sizes AS (
    SELECT group_name, count(*) AS group_games,
           coalesce(sum(total_players), 0)::BIGINT AS group_players
    FROM (SELECT DISTINCT group_name, game_id FROM members JOIN credits USING (studio))
    LEFT JOIN game_totals USING (game_id)
    GROUP BY group_name
)
SELECT studio,
       (SELECT count(*) FROM credits WHERE studio = members.studio) AS games,
       group_name,
       count(*) OVER (PARTITION BY group_name) AS group_studios,
       group_games,
       group_players
FROM members JOIN group_sizes USING (group_name)
