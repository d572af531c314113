WITH RECURSIVE met AS MATERIALIZED (
    SELECT username, opponent, count(*) AS games FROM ${rival_sides} GROUP BY ALL
), reach(origin, username) AS (
    SELECT username, username FROM met GROUP BY username HAVING username < min(opponent)
    UNION
    SELECT origin, opponent FROM reach JOIN met USING (username) WHERE opponent > origin
)
SELECT username, pool, count(*) OVER members AS pool_players, (sum(sides) OVER members // 2)::BIGINT AS pool_games
FROM (SELECT username, min(origin) AS pool FROM reach GROUP BY username)
JOIN (SELECT username, sum(games) AS sides FROM met GROUP BY username) USING (username)
WINDOW members AS (PARTITION BY pool)
