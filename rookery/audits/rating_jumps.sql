SELECT username, time_class, lag(game_id) OVER history AS previous_game_id, lag(end_time) OVER history AS previous_end,
       game_id, end_time, rating, rating - lag(rating) OVER history AS jump
FROM ${sides}
WHERE rules = 'chess' AND score IS NOT NULL AND end_time IS NOT NULL AND time_class IS NOT NULL AND rating > 0
  AND username NOT IN ('unknown', 'None')
WINDOW history AS (PARTITION BY username, time_class ORDER BY end_time, game_id, colour DESC)
QUALIFY abs(jump) > 50
