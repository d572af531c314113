WITH split AS (
    SELECT game_id, regexp_extract_all(
        array_to_string([line FOR line IN string_split(pgn, chr(10)) IF NOT starts_with(line, '[')], chr(10)),
        '\{[^}]*\}?|[^\s\v{]+'
    ) AS parts
    FROM silver_games
), tokens AS (
    SELECT game_id, rtrim(regexp_replace(unnest(parts), '^\d+\.+', ''), '!?') AS move,
           unnest(range(len(parts))) AS number, unnest(parts[2:]) AS follower
    FROM split
), moves AS (
    SELECT *, regexp_extract(follower, '^\{\[%clk (\d+):(\d\d):(\d\d(?:\.\d+)?)\]\}$', ['h', 'm', 's']) AS clock
    FROM tokens WHERE regexp_full_match(move, '([KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](=[QRBN])?|O-O(-O)?)[+#]?')
)
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY number))::INTEGER AS ply,
       if(ply % 2 = 1, 'white', 'black') AS colour, move,
       try_cast(clock.h AS DOUBLE) * 3600 + try_cast(clock.m AS DOUBLE) * 60 + try_cast(clock.s AS DOUBLE) AS clock_seconds
FROM moves
