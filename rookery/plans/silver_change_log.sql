WITH incoming AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS versions
    FROM ${accepted_games}
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY game_id)
), compared AS (
    SELECT n.game_id, batch_id, versions, s.game_id IS NULL AS is_new, list_sort([
        name FOR name IN json_keys(to_json(s))
        IF name NOT IN ('extraction_timestamp', 'updated_at') AND (to_json(s) ->> name) IS DISTINCT FROM (to_json(n) ->> name)
    ]) AS differing
    FROM incoming n LEFT JOIN silver_games s ON n.game_id = s.game_id
)
SELECT game_id, batch_id, versions,
       CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END AS action,
       if(action = 'update', array_to_string(differing, ','), '') AS changed_columns
FROM compared
