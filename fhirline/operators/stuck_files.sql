SELECT file_name, status, CASE status WHEN 'UPLOAD_SUCCESS' THEN 'validation' WHEN 'VALIDATION_SUCCESS' THEN 'ingestion'
       ELSE 'load' END AS next_stage,
       (epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(updated)) / 3600000000.0 AS hours_waiting
FROM file_ledger
WHERE status IN ('UPLOAD_SUCCESS', 'VALIDATION_SUCCESS', 'INGESTION_SUCCESS')
  AND updated < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 HOUR
