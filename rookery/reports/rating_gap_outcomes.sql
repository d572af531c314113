SELECT time_class, (floor(gap / 50) * 50)::INTEGER AS gap_from, count(*) AS games,
       count(*) FILTER (outcome = 'win') AS white_wins, count(*) FILTER (outcome = 'draw') AS draws,
       count(*) FILTER (outcome = 'loss') AS black_wins, (white_wins + draws / 2) / games AS white_score,
       avg(1 / (1 + pow(10, -gap / 400))) AS expected_score
FROM (
    SELECT *, greatest(-800, least(800, white_rating - black_rating)) AS gap
    FROM silver_games
    WHERE outcome IN ('win', 'loss', 'draw') AND white_rating > 0 AND black_rating > 0
)
GROUP BY time_class, gap_from
