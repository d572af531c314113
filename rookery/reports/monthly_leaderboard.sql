WITH closing AS (
    SELECT date_trunc('month', end_time) AS start, time_class, username, count(*) AS games, arg_max(rating, number) AS rating
    FROM ${rated_sides} GROUP BY ALL HAVING games >= 3
), placed AS (
    SELECT *, rank() OVER (PARTITION BY start, time_class ORDER BY rating DESC) AS place,
           cume_dist() OVER (PARTITION BY start, time_class ORDER BY rating) AS percentile
    FROM closing
)
SELECT strftime(p.start, '%Y-%m') AS month, p.* EXCLUDE (start), earlier.place AS previous_place
FROM placed p
LEFT JOIN placed earlier
ON earlier.username = p.username AND earlier.time_class = p.time_class AND earlier.start + INTERVAL 1 MONTH = p.start
