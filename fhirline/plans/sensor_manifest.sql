SELECT (nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 6), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 2), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 3), '')) AS route, list_sort(list(DISTINCT file_name)) AS files FROM file_ledger WHERE status = 'UPLOAD_SUCCESS' AND (nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 6), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 2), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 3), '')) IS NOT NULL GROUP BY 1
