WITH used AS (
    SELECT time_class, isodow(end_time) AS weekday, hour(end_time) AS hour, game_id, username
    FROM ${sides} WHERE end_time IS NOT NULL AND time_class IS NOT NULL
), grid AS (
    FROM (SELECT DISTINCT time_class FROM used), range(1, 8) AS weekdays(weekday), range(24) AS hours(hour)
)
SELECT time_class, weekday::INTEGER AS weekday, hour::INTEGER AS hour, count(DISTINCT game_id) AS games,
       count(DISTINCT username) AS players, games / sum(games) OVER (PARTITION BY time_class) AS share
FROM grid LEFT JOIN used USING (time_class, weekday, hour)
GROUP BY time_class, weekday, hour
