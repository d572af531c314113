SELECT grouping(month, time_class, rules)::INTEGER AS level, month, time_class, rules, count(*) // 2 AS games,
       count(DISTINCT username) AS players,
       count(*) FILTER (colour = 'white' AND score = 1) AS white_wins,
       count(*) FILTER (colour = 'black' AND score = 1) AS black_wins,
       count(*) FILTER (colour = 'white' AND score = 0.5) AS draws,
       avg(nullif(duration_minutes, 0))::DOUBLE AS avg_duration_minutes
FROM (SELECT *, strftime(end_time, '%Y-%m') AS month FROM ${sides})
GROUP BY CUBE (month, time_class, rules)
