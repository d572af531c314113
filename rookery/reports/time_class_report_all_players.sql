-- Rounds in integers: (2 |a| + n) // 2n is |a| / n to the nearest whole number, halves up.
WITH totals AS (
    SELECT source_username, time_class, count(*) AS n,
           count(*) FILTER (outcome = 'win') AS wins,
           count(*) FILTER (outcome = 'loss') AS losses,
           count(*) FILTER (outcome = 'draw') AS draws,
           (sum(duration_minutes) * 100)::HUGEINT AS cents, nullif(10 * count(duration_minutes), 0) AS per_tenth,
           sum(white_rating) AS ratings, nullif(count(white_rating), 0) AS rated
    FROM silver_games WHERE source_username IS NOT NULL GROUP BY ALL
)
SELECT source_username, time_class,
       (row_number() OVER (PARTITION BY source_username ORDER BY n DESC, time_class NULLS LAST))::INTEGER AS place,
       n AS total_games,
       printf('%.1f%%', ((2000 * wins + n) // (2 * n)) / 10) AS win_rate,
       printf('%.1f%%', ((2000 * losses + n) // (2 * n)) / 10) AS loss_rate,
       printf('%.1f%%', ((2000 * draws + n) // (2 * n)) / 10) AS draw_rate,
       sign(cents) * ((2 * abs(cents) + per_tenth) // (2 * per_tenth)) / 10 AS avg_duration_minutes,
       (sign(ratings) * ((2 * abs(ratings) + rated) // (2 * rated)))::BIGINT AS avg_opponent_rating
FROM totals
