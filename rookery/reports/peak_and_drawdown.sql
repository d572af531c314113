SELECT username, time_class, max(rating) AS peak_rating, first(end_time ORDER BY rating DESC, number) AS peak_time,
       arg_max(rating, number) AS latest_rating, max(drawdown) AS max_drawdown,
       first(end_time ORDER BY drawdown DESC, number) FILTER (drawdown > 0) AS trough_time
FROM (SELECT *, max(rating) OVER (PARTITION BY username, time_class ORDER BY number) - rating AS drawdown FROM ${rated_sides})
GROUP BY username, time_class
