SELECT lower(username) AS player,
       (row_number() OVER (PARTITION BY player ORDER BY opponent_rating DESC, end_time DESC NULLS LAST, game_id))::INTEGER AS place,
       game_id, opponent, opponent_rating, time_class, end_time
FROM ${sides}
WHERE score = 1 AND opponent_rating > 0 AND lower(username) IN (SELECT lower(source_username) FROM silver_games)
QUALIFY place <= 10
