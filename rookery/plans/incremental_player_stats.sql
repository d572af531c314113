SELECT coalesce(n.username, o.username) AS username, coalesce(n.total_games, 0) AS total_games,
       if(n.username IS NULL, 0, n.avg_rating) AS avg_rating, coalesce(n.win_rate, 0) AS win_rate,
       coalesce(n.loss_rate, 0) AS loss_rate, coalesce(n.draw_rate, 0) AS draw_rate,
       coalesce(n.avg_duration_minutes, 0) AS avg_duration_minutes,
       CASE WHEN o.username IS NULL THEN 'new' WHEN n.username IS NULL THEN 'gone' ELSE 'changed' END AS change,
       coalesce(n.total_games, 0) - coalesce(o.total_games, 0) AS games_delta
FROM ${player_stats} o FULL JOIN ${stats_after_load} n ON o.username = n.username
WHERE o IS DISTINCT FROM n
