WITH c AS (SELECT *, (CASE WHEN source_path IS NULL OR source_path = '' THEN 'path'
      WHEN file_format IS NULL OR file_format NOT IN ('JSON', 'XML') THEN 'format'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process) THEN 'process'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process AND r.subprocess = u.subprocess) THEN 'subprocess'
 END) AS reason FROM upload_requests u)
SELECT file_format, process, subprocess, date_trunc('second', requested_at) AS second, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT source_path) AS BIGINT) AS paths, list_sort(list(request_id)) AS request_ids
FROM c WHERE reason IS NULL GROUP BY ALL HAVING count(*) >= 2
