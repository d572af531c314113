-- The games of the good responses, each with its whole document.
SELECT fetch_id, position::INTEGER AS position, document ->> 'url' AS url,
       CASE WHEN url IS NOT NULL THEN string_split(url, '/')[-1]
            WHEN json_type(document, '$.game_id') = 'VARCHAR' THEN document ->> 'game_id' END AS game_id,
       username AS source_username, period AS source_period, fetched_at AS extraction_timestamp, document
FROM (SELECT * EXCLUDE (games), unnest(games) AS document, unnest(range(len(games))) AS position FROM ${judged_responses})
