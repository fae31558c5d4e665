SELECT id, CAST(count(DISTINCT file_name) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS rows,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM (SELECT DISTINCT id, file_name, position FROM staged_resources WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
