WITH records AS (
    SELECT username, opponent, count(*) AS games, sum(score) AS points FROM ${rival_sides} WHERE score IS NOT NULL GROUP BY ALL
)
SELECT pair.username AS player_a, pair.opponent AS player_b, count(*) AS shared_opponents,
       sum(a.games)::BIGINT AS a_games, sum(a.points) AS a_points, sum(b.games)::BIGINT AS b_games, sum(b.points) AS b_points
FROM records pair
JOIN records a ON a.username = pair.username
JOIN records b ON b.username = pair.opponent AND b.opponent = a.opponent
WHERE pair.username < pair.opponent
GROUP BY ALL
