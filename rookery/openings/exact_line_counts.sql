-- What the frequent-items sketch estimates: the count of every run of four moves.
SELECT line, count(*) AS occurrences
FROM (
    SELECT unnest([array_to_string(moves[ply:ply + 3], ' ') FOR ply IN range(1, len(moves) - 2)]) AS line
    FROM ${games_with_moves}
)
GROUP BY line
