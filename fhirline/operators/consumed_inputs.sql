SELECT 'landing' AS zone, regexp_extract(path, '[^/]*$') AS file_name, path FROM landed_files
WHERE regexp_extract(path, '[^/]*$') IN (SELECT file_name FROM file_ledger WHERE status IN ('INGESTION_SUCCESS', 'LOAD_SUCCESS', 'LOAD_FAILED'))
UNION ALL
SELECT DISTINCT 'staging', file_name, CAST(NULL AS VARCHAR) FROM staged_resources
WHERE file_name IN (SELECT file_name FROM file_ledger WHERE status = 'LOAD_SUCCESS')
