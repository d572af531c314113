SELECT username, strftime(end_time, '%Y-%m') AS month, count(*) AS games, sum(score) AS points,
       sum(1 / (1 + pow(10, -gap / 400))) AS expected_points, points / expected_points AS surprise,
       avg(opponent_rating) + 400 * (count(*) FILTER (score = 1) - count(*) FILTER (score = 0)) / games AS performance_rating,
       count(*) FILTER (score = 1 AND gap <= -200) AS upset_wins
FROM (
    SELECT *, greatest(-800, least(800, rating - opponent_rating)) AS gap
    FROM ${sides}
    WHERE score IS NOT NULL AND end_time IS NOT NULL AND rating > 0 AND opponent_rating > 0
)
GROUP BY username, month
