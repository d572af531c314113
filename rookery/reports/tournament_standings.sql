WITH games AS MATERIALIZED (
    SELECT document ->> '$.tournament' AS tournament, white_username, black_username,
           CASE outcome WHEN 'win' THEN 1 WHEN 'draw' THEN 0.5 ELSE 0 END::DOUBLE AS score
    FROM ${clean_games} JOIN ${stored_documents} USING (doc_id)
    WHERE json_type(document, '$.tournament') = 'VARCHAR' AND tournament <> '' AND white_username <> black_username
      AND white_username NOT IN ('unknown', 'None') AND black_username NOT IN ('unknown', 'None')
), played AS (
    SELECT tournament, white_username AS username, black_username AS opponent, score FROM games
    UNION ALL SELECT tournament, black_username, white_username, 1 - score FROM games
), totals AS (
    SELECT tournament, username AS opponent, sum(score) AS opposing FROM played GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tournament ORDER BY points DESC, buchholz DESC, sonneborn_berger DESC) AS place
FROM (
    SELECT tournament, username, count(*) AS games, count(*) FILTER (score = 1) AS wins, sum(score) AS points,
           sum(opposing) AS buchholz, sum(score * opposing) AS sonneborn_berger
    FROM played JOIN totals USING (tournament, opponent) GROUP BY ALL
)
