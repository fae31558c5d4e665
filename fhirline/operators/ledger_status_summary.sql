SELECT (nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 6), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 2), '') || '/' || nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 3), '')) AS route, status, CAST(count(*) AS BIGINT) AS files FROM file_ledger GROUP BY ALL
