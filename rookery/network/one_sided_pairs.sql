SELECT username AS winner, opponent AS loser, count(*) AS games, count(*) FILTER (score = 1) AS wins,
       games / sum(games) OVER (PARTITION BY opponent) AS loser_share,
       wins / nullif(sum(wins) OVER (PARTITION BY username), 0) AS winner_share, count(DISTINCT end_time::DATE) AS days
FROM ${rival_sides}
WHERE score IS NOT NULL
GROUP BY username, opponent
QUALIFY games >= 5 AND wins >= 0.9 * games AND loser_share >= 0.25
