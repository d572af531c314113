SELECT username, account, first_value(username) OVER (alike ORDER BY games DESC, username) AS preferred, games,
       (sum(games) OVER alike)::BIGINT AS account_games
FROM (SELECT username, lower(trim(username, ' ')) AS account, count(*) AS games FROM ${sides} GROUP BY username)
WINDOW alike AS (PARTITION BY account)
QUALIFY count(*) OVER alike > 1
