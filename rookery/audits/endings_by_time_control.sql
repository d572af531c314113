WITH used AS (
    SELECT document ->> '$.time_control' AS time_control, lower(document ->> '$.white.result') AS white,
           lower(document ->> '$.black.result') AS black,
           try_cast(json_extract(document, '$.accuracies.white')::VARCHAR AS DOUBLE)
           + try_cast(json_extract(document, '$.accuracies.black')::VARCHAR AS DOUBLE) AS accuracies
    FROM ${stored_documents}
    WHERE json_type(document, ['$.time_control', '$.white.result', '$.black.result']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
)
SELECT time_control, if(white = 'win', black, white) AS ending, count(*) AS games,
       games / sum(games) OVER (PARTITION BY time_control) AS share, count(accuracies) AS reviewed,
       avg(accuracies) / 2 AS avg_accuracy
FROM used
GROUP BY time_control, ending
