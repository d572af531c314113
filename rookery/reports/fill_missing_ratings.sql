WITH sides AS ${sides}
SELECT s.game_id, s.colour, s.username, d.rating AS filled_rating, d.game_id AS donor_game_id
FROM (FROM sides WHERE coalesce(rating, 0) <= 0) s
LEFT JOIN (FROM sides WHERE rating > 0 AND username NOT IN ('unknown', 'None')) d
ON d.username = s.username AND d.time_class = s.time_class AND d.rules = s.rules
AND d.end_time < s.end_time AND d.end_time >= s.end_time - INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY s.game_id, s.colour ORDER BY d.end_time DESC, d.game_id DESC, d.colour) = 1
