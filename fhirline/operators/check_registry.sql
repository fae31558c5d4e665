SELECT request_id, reason IS NULL AS ok, reason AS reject_reason FROM (
  SELECT request_id, (CASE WHEN file_format IS NULL OR file_format NOT IN ('JSON', 'XML') THEN 'format'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process) THEN 'process'
      WHEN NOT EXISTS (SELECT 1 FROM process_registry r WHERE r.process = u.process AND r.subprocess = u.subprocess) THEN 'subprocess'
 END) AS reason FROM upload_requests u)
