SELECT username, colour, (row_number() OVER (own ORDER BY games DESC, eco))::INTEGER AS place, eco, games,
       games / sum(games) OVER own AS share, points / games AS score_rate,
       sum(points) OVER everyone / sum(games) OVER everyone AS field_score_rate
FROM (
    SELECT username, colour, eco, count(*) AS games, sum(score) AS points
    FROM ${opening_sides} WHERE score IS NOT NULL GROUP BY ALL
)
WINDOW own AS (PARTITION BY username, colour), everyone AS (PARTITION BY eco, colour)
QUALIFY place <= 3
