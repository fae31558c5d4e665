WITH c AS (SELECT *, (CASE WHEN source_path IS NULL OR source_path = '' THEN 'path'
      WHEN file_format IS NULL OR file_format NOT IN ('JSON', 'XML') THEN 'format'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process) THEN 'process'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process AND r.subprocess = u.subprocess) THEN 'subprocess'
 END) AS reason FROM upload_requests u)
SELECT date_trunc('hour', requested_at) AS hour, process, subprocess, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(reason IS NULL) AS BIGINT) AS admitted
FROM c GROUP BY ALL
