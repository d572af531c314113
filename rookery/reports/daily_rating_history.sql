SELECT *, close_rating::BIGINT - lag(close_rating) OVER days AS rating_change,
       (day - lag(day) OVER days - 1)::INTEGER AS idle_days
FROM (
    SELECT username, time_class, end_time::DATE AS day, count(*) AS games, arg_min(rating, number) AS open_rating,
           max(rating) AS high_rating, min(rating) AS low_rating, arg_max(rating, number) AS close_rating
    FROM ${rated_sides} GROUP BY ALL
)
WINDOW days AS (PARTITION BY username, time_class ORDER BY day)
