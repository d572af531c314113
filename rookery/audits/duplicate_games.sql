SELECT game_id, first_value(game_id) OVER (alike ORDER BY updated_at DESC NULLS LAST, game_id) AS kept_game_id,
       count(*) OVER alike AS copies, game_id = kept_game_id AS keep
FROM silver_games
WHERE end_time IS NOT NULL AND pgn NOT IN ('', 'None')
WINDOW alike AS (PARTITION BY white_username, black_username, end_time, pgn)
QUALIFY copies > 1
