WITH given AS (
    SELECT request_id, coalesce(username, 'zorvantide') AS username, coalesce(year, '2024') AS year,
           CASE WHEN length(month) = 1 THEN '0' || month ELSE coalesce(month, '01') END AS month
    FROM archive_requests
)
SELECT *, '' NOT IN (username, year, month) AS valid,
       CASE WHEN valid THEN year || '-' || month END AS period,
       CASE WHEN valid THEN '/player/' || username || '/games/' || year || '/' || month END AS archive_path
FROM given
