SELECT update_id, (CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' WHEN json_type(j, '$.file_name') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.file_name') = '' THEN 'missing_key' WHEN json_type(j, '$.status') IS NOT NULL AND (json_type(j, '$.status') <> 'VARCHAR' OR json_extract_string(j, '$.status') NOT IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED', 'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED')) THEN 'bad_status' END) AS reason FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM (SELECT update_id, arg_min(emitted_at, received_at) AS emitted_at, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM status_updates GROUP BY update_id)) WHERE (CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' WHEN json_type(j, '$.file_name') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.file_name') = '' THEN 'missing_key' WHEN json_type(j, '$.status') IS NOT NULL AND (json_type(j, '$.status') <> 'VARCHAR' OR json_extract_string(j, '$.status') NOT IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED', 'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED')) THEN 'bad_status' END) IS NOT NULL
