WITH c AS (SELECT *, (CASE WHEN source_path IS NULL OR source_path = '' THEN 'path'
      WHEN file_format IS NULL OR file_format NOT IN ('JSON', 'XML') THEN 'format'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process) THEN 'process'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process AND r.subprocess = u.subprocess) THEN 'subprocess'
 END) AS reason FROM upload_requests u)
SELECT request_id, reason IS NULL AS admitted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN 'ING_' || process || '_' || subprocess || '_' || strftime(requested_at, '%Y%m%d%H%M%S') || '-' || substr(sha256(source_path), 1, 16) || '.' || file_format END AS file_name,
       CASE WHEN reason IS NULL THEN file_format || '/' || process || '/' || subprocess || '/' || 'ING_' || process || '_' || subprocess || '_' || strftime(requested_at, '%Y%m%d%H%M%S') || '-'
            || substr(sha256(source_path), 1, 16) || '.' || file_format END AS landing_path,
       CASE WHEN source_path <> '' THEN regexp_extract(source_path, '[^/]*$') END AS original_file_name
FROM c
