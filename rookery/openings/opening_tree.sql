WITH lines AS (
    SELECT moves[1:depth] AS played, count(*) AS games, count(*) FILTER (outcome = 'win') AS white_wins,
           count(*) FILTER (outcome = 'draw') AS draws, count(*) FILTER (outcome = 'loss') AS black_wins
    FROM ${games_with_moves}, range(11) AS depths(depth)
    WHERE outcome IN ('win', 'loss', 'draw') AND len(moves) >= greatest(depth, 1)
    GROUP BY played
)
SELECT array_to_string(l.played, ' ') AS line, len(l.played)::INTEGER AS depth, l.* EXCLUDE (played),
       l.games / parent.games AS share
FROM lines l JOIN lines parent ON parent.played = array_pop_back(l.played)
WHERE l.games >= 5 AND len(l.played) > 0
