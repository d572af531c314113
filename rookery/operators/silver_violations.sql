SELECT batch_id, violation[1] AS column_name, violation[2] AS rule, count(*) AS bad_rows
FROM (
    SELECT batch_id, unnest(broken) AS violation FROM ${checked_rows}
    UNION ALL
    SELECT batch_id, ('game_id', 'duplicate') FROM staged_games QUALIFY count(*) OVER (PARTITION BY batch_id, game_id) > 1
)
GROUP BY ALL
