SELECT request_id, 'ING_' || process || '_' || subprocess || '_' || strftime(requested_at, '%Y%m%d%H%M%S') AS stem,
       'ING_' || process || '_' || subprocess || '_' || strftime(requested_at, '%Y%m%d%H%M%S') || '-' || substr(sha256(source_path), 1, 16) || '.' || file_format AS file_name
FROM upload_requests
