WITH linked AS (
    SELECT username, end_time, opponent, score, lag(opponent) OVER history AS last_opponent,
           lag(score) OVER history AS last_score,
           coalesce(end_time <= lag(end_time) OVER history + INTERVAL 30 MINUTE, false) AS continues
    FROM ${sides}
    WHERE score IS NOT NULL AND end_time IS NOT NULL AND time_class IN ('bullet', 'blitz', 'rapid')
    WINDOW history AS (PARTITION BY username ORDER BY end_time, game_id, colour DESC)
)
SELECT username, min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS games, sum(score) AS points,
       count(DISTINCT opponent) AS opponents, count(*) FILTER (continues AND opponent = last_opponent) AS rematches,
       count(*) FILTER (continues AND last_score = 0) AS games_after_loss,
       coalesce(sum(score) FILTER (continues AND last_score = 0), 0) AS points_after_loss
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY username ORDER BY end_time) AS sitting FROM linked)
GROUP BY username, sitting
