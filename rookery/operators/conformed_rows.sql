-- The staged rows in silver's types; a number that does not fit becomes null.
SELECT * REPLACE (
    try_cast(white_rating AS INTEGER) AS white_rating,
    try_cast(black_rating AS INTEGER) AS black_rating,
    try_cast(rating_diff AS INTEGER) AS rating_diff,
    try_cast(duration_minutes::VARCHAR AS DECIMAL(10, 2)) AS duration_minutes
)
FROM staged_games
