WITH wins AS (
    SELECT game_id, if(lower(white_username) = 'zorvantide', black_username, white_username) AS opponent,
           if(lower(white_username) = 'zorvantide', black_rating, white_rating) AS opponent_rating, time_class, end_time
    FROM silver_games
    WHERE lower(source_username) = 'zorvantide'
      AND lower(CASE outcome WHEN 'win' THEN white_username WHEN 'loss' THEN black_username END) = 'zorvantide'
)
SELECT (row_number() OVER (ORDER BY opponent_rating DESC NULLS FIRST, end_time DESC NULLS LAST, game_id))::INTEGER AS place, *
FROM wins
QUALIFY place <= 10
