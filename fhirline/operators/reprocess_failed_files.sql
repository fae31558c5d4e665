SELECT file_name, 'validation' AS stage FROM file_ledger
WHERE status = 'VALIDATION_FAILED' AND file_name IN (SELECT regexp_extract(path, '[^/]*$') FROM landed_files)
UNION ALL
SELECT file_name, 'ingestion' FROM file_ledger
WHERE status = 'INGESTION_FAILED' AND file_name IN (SELECT regexp_extract(path, '[^/]*$') FROM landed_files)
UNION ALL
SELECT file_name, 'load' FROM file_ledger
WHERE status = 'LOAD_FAILED' AND file_name IN (SELECT file_name FROM staged_resources)
