SELECT game_id, colour, username, rating, opponent, opponent_rating, outcome, score, time_class, end_time,
       duration_minutes::DOUBLE AS duration_minutes
FROM ${sides}
