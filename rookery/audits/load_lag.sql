WITH months AS (
    SELECT strftime(end_time, '%Y-%m') AS month, count(*) AS games,
           list_sort(list((epoch_us(updated_at) - epoch_us(end_time)) / 3.6e9)) AS lags,
           count(*) FILTER (updated_at >= date_trunc('month', end_time) + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS late_games
    FROM silver_games WHERE end_time IS NOT NULL AND updated_at IS NOT NULL GROUP BY month
)
SELECT month, games, lags[ceil(0.5 * games)::BIGINT] AS median_hours, lags[ceil(0.95 * games)::BIGINT] AS p95_hours,
       lags[games] AS max_hours, late_games
FROM months
