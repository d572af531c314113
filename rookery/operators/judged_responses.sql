-- The distinct responses, each with its period and either its games or its error.
WITH parsed AS (
    SELECT DISTINCT *, year || '-' || CASE WHEN length(month) < 2 THEN lpad(month, 2, '0') ELSE month END AS period,
           CASE WHEN http_status = 404 THEN '{}' WHEN json_valid(body) THEN body END AS archive
    FROM archive_responses
), listed AS (
    SELECT *, json_extract(archive, '$.games[*]') AS elements FROM parsed
)
SELECT * EXCLUDE (archive, elements, body),
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 AND http_status <> 404 THEN 'http_error'
            WHEN json_type(archive) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(archive, '$.games') <> 'ARRAY' THEN 'bad_games'
            WHEN len([g FOR g IN elements IF json_type(g) <> 'OBJECT' OR json_type(g, '$.url') <> 'VARCHAR']) > 0
                THEN 'bad_games'
       END AS error,
       CASE WHEN error IS NULL THEN elements END AS games
FROM listed
