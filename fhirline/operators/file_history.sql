WITH g AS (SELECT update_id, emitted_at, received_at, json_extract_string(j, '$.file_name') AS file_name, json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.description') AS description, json_extract_string(j, '$.original_file_name') AS original_file_name, json_type(j, '$.status') IS NOT NULL AS has_status, json_type(j, '$.description') IS NOT NULL AS has_description, json_type(j, '$.original_file_name') IS NOT NULL AS has_original_file_name FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM (SELECT update_id, arg_min(emitted_at, received_at) AS emitted_at, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM status_updates GROUP BY update_id)) WHERE (CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' WHEN json_type(j, '$.file_name') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.file_name') = '' THEN 'missing_key' WHEN json_type(j, '$.status') IS NOT NULL AND (json_type(j, '$.status') <> 'VARCHAR' OR json_extract_string(j, '$.status') NOT IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED', 'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED')) THEN 'bad_status' END) IS NULL AND json_type(j, '$.status') IS NOT NULL),
n AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY emitted_at, update_id) AS INTEGER) AS seq,
             update_id, status, description, emitted_at, received_at,
             lead(emitted_at) OVER (PARTITION BY file_name ORDER BY emitted_at, update_id) AS "until"
      FROM g)
SELECT file_name, seq, update_id, status, description, emitted_at, received_at, "until",
       (epoch_us("until") - epoch_us(emitted_at)) / 1000000.0 AS seconds
FROM n
