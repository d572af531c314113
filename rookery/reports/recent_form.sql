SELECT game_id, colour, username, row_number() OVER history AS game_number,
       avg(score) OVER (history ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS form,
       (epoch_us(end_time) - lag(epoch_us(end_time)) OVER history) / 1e6 AS rest_seconds,
       count(*) OVER (
           PARTITION BY username ORDER BY end_time
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ) AS games_last_week
FROM ${sides}
WHERE score IS NOT NULL AND end_time IS NOT NULL
WINDOW history AS (PARTITION BY username ORDER BY end_time, game_id, colour DESC)
