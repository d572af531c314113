-- Rounds in integers: (2 |a| + n) // 2n is |a| / n to the nearest whole number, halves up.
WITH totals AS (
    SELECT username, count(*) AS n, count(rating) AS rated, sum(rating) * 100 AS rating_cents,
           count(*) FILTER (outcome = 'win') AS wins,
           count(*) FILTER (outcome = 'loss') AS losses,
           count(*) FILTER (outcome = 'draw') AS draws,
           count(*) FILTER (duration_minutes <> 0) AS timed, (sum(duration_minutes) * 100)::HUGEINT AS minute_cents
    FROM ${sides} GROUP BY username
)
SELECT username, n AS total_games,
       CASE WHEN abs(mean_rating) < 1e8 THEN mean_rating ELSE error('the mean does not fit') END AS avg_rating,
       ((20000 * wins + n) // (2 * n)) / 10000 AS win_rate,
       ((20000 * losses + n) // (2 * n)) / 10000 AS loss_rate,
       ((20000 * draws + n) // (2 * n)) / 10000 AS draw_rate,
       coalesce(sign(minute_cents) * ((2 * abs(minute_cents) + timed) // nullif(2 * timed, 0)), 0) / 100 AS avg_duration_minutes,
       TIMESTAMP '2024-02-01' AS last_updated
FROM (
    SELECT *, coalesce(sign(rating_cents) * ((2 * abs(rating_cents) + rated) // nullif(2 * rated, 0)), 0) / 100 AS mean_rating
    FROM totals
)
