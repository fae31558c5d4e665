WITH l AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS file_name FROM landed_files WHERE regexp_extract(path, '[^/]*$') NOT LIKE '\_%' ESCAPE '\'),
s AS (SELECT DISTINCT file_name FROM staged_resources)
SELECT file_name, 'landed_unknown' AS issue FROM l WHERE file_name NOT IN (SELECT file_name FROM file_ledger)
UNION ALL SELECT file_name, 'staged_unknown' FROM s WHERE file_name NOT IN (SELECT file_name FROM file_ledger)
UNION ALL SELECT file_name, 'missing_landed' FROM file_ledger
  WHERE status IN ('UPLOAD_SUCCESS', 'VALIDATION_SUCCESS') AND file_name NOT IN (SELECT file_name FROM l)
UNION ALL SELECT file_name, 'missing_staged' FROM file_ledger
  WHERE status = 'INGESTION_SUCCESS' AND file_name NOT IN (SELECT file_name FROM s)
UNION ALL SELECT file_name, 'stale_landed' FROM l
  WHERE file_name IN (SELECT file_name FROM file_ledger WHERE status IN ('INGESTION_SUCCESS', 'LOAD_SUCCESS'))
UNION ALL SELECT file_name, 'stale_staged' FROM s
  WHERE file_name IN (SELECT file_name FROM file_ledger WHERE status = 'LOAD_SUCCESS')
