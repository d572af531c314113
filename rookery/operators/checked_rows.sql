-- The staged rows, each with the list of the constraints that it breaks on its own.
SELECT *, [(c[1], c[2]) FOR c IN [
    ('game_id', 'too_long', length(game_id) > 64),
    ('url', 'too_long', length(url) > 512),
    ('white_username', 'too_long', length(white_username) > 128),
    ('black_username', 'too_long', length(black_username) > 128),
    ('source_username', 'too_long', length(source_username) > 128),
    ('time_class', 'too_long', length(time_class) > 32),
    ('rules', 'too_long', length(rules) > 32),
    ('outcome', 'too_long', length(outcome) > 16),
    ('source_period', 'too_long', length(source_period) > 16),
    ('white_rating', 'out_of_range', white_rating NOT BETWEEN -2147483648 AND 2147483647),
    ('black_rating', 'out_of_range', black_rating NOT BETWEEN -2147483648 AND 2147483647),
    ('rating_diff', 'out_of_range', rating_diff NOT BETWEEN -2147483648 AND 2147483647),
    ('duration_minutes', 'out_of_range', NOT isfinite(duration_minutes) OR abs(duration_minutes) >= 99999999.995),
    ('game_id', 'missing', game_id IS NULL),
    ('white_username', 'missing', white_username IS NULL),
    ('black_username', 'missing', black_username IS NULL)
] IF c[3]] AS broken
FROM staged_games
