SELECT file_name, nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 1), '') AS prefix, nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 2), '') AS process, nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 3), '') AS subprocess,
       try_strptime(nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 4), ''), '%Y%m%d%H%M%S') AS file_time, nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 5), '') AS hash,
       nullif(regexp_extract(file_name, '^([^_]+)_([^_]+)_(.+)_(\d{14})(?:-([0-9a-f]{16}))?\.([^.]+)$', 6), '') AS file_format
FROM file_ledger
