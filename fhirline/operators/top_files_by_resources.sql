SELECT CAST(row_number() OVER (ORDER BY resources DESC, file_name) AS INTEGER) AS rank, file_name, resources, distinct_ids
FROM (SELECT file_name, CAST(count(*) AS BIGINT) AS resources, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
      FROM staged_resources GROUP BY file_name)
ORDER BY resources DESC, file_name LIMIT 10
