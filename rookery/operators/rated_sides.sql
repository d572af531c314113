-- The sides of the rating histories, numbered in order per player and time class.
SELECT username, time_class, end_time, rating,
       row_number() OVER (PARTITION BY username, time_class ORDER BY end_time, game_id, colour DESC) AS number
FROM ${sides}
WHERE rules = 'chess' AND end_time IS NOT NULL AND time_class IS NOT NULL AND rating > 0
