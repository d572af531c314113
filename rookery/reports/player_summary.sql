SELECT username, total_games, round(avg_rating::DECIMAL(10, 2))::BIGINT AS avg_rating,
       round(win_rate::DECIMAL(5, 4) * 100, 1) || '%' AS win_rate,
       round(loss_rate::DECIMAL(5, 4) * 100, 1) || '%' AS loss_rate,
       round(draw_rate::DECIMAL(5, 4) * 100, 1) || '%' AS draw_rate,
       round(avg_duration_minutes::DECIMAL(10, 2), 1)::DOUBLE AS avg_minute_per_game
FROM ${player_stats}
WHERE username = 'Zorvantide'
