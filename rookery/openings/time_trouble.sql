WITH controls AS (
    SELECT game_id, try_cast(split_part(time_control, '+', 1) AS INTEGER) AS base,
           coalesce(try_cast(split_part(time_control, '+', 2) AS INTEGER), 0) AS increment
    FROM ${pgn_tags} WHERE regexp_full_match(time_control, '\d{1,6}(\+\d{1,6})?')
), moves AS (
    SELECT *, greatest(0, coalesce(lag(clock_seconds) OVER own, base) + increment - clock_seconds) AS thinking
    FROM ${pgn_moves} JOIN controls USING (game_id) WHERE base > 0
    WINDOW own AS (PARTITION BY game_id, colour ORDER BY ply)
), clocked AS (
    SELECT game_id, colour, count(*) AS played, sum(thinking) AS thought, max(thinking) AS longest,
           bool_or(clock_seconds < base / 10) AS in_trouble
    FROM moves GROUP BY game_id, colour HAVING count(clock_seconds) = count(*)
)
SELECT username, count(*) AS games, sum(played)::BIGINT AS moves, count(*) FILTER (in_trouble) AS trouble_games,
       sum(thought) / sum(played) AS avg_think_seconds, max(longest) AS longest_think_seconds,
       avg(score) FILTER (in_trouble) AS trouble_score, avg(score) FILTER (NOT in_trouble) AS calm_score
FROM clocked JOIN ${sides} USING (game_id, colour)
WHERE score IS NOT NULL
GROUP BY username
