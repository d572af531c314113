-- Both sides of every game, with the game's other columns.
WITH scored AS (
    SELECT *, CASE outcome WHEN 'win' THEN 1 WHEN 'draw' THEN 0.5 WHEN 'loss' THEN 0 END::DOUBLE AS score FROM silver_games
)
SELECT *, 'white' AS colour, white_username AS username, white_rating AS rating,
       black_username AS opponent, black_rating AS opponent_rating
FROM scored
UNION ALL
SELECT * REPLACE (CASE outcome WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE 'draw' END AS outcome, 1 - score AS score),
       'black', black_username, black_rating, white_username, white_rating
FROM scored
