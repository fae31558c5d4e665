WITH g AS (SELECT update_id, emitted_at, received_at, json_extract_string(j, '$.file_name') AS file_name, json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.description') AS description, json_extract_string(j, '$.original_file_name') AS original_file_name, json_type(j, '$.status') IS NOT NULL AS has_status, json_type(j, '$.description') IS NOT NULL AS has_description, json_type(j, '$.original_file_name') IS NOT NULL AS has_original_file_name FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM (SELECT update_id, arg_min(emitted_at, received_at) AS emitted_at, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM status_updates GROUP BY update_id)) WHERE (CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' WHEN json_type(j, '$.file_name') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.file_name') = '' THEN 'missing_key' WHEN json_type(j, '$.status') IS NOT NULL AND (json_type(j, '$.status') <> 'VARCHAR' OR json_extract_string(j, '$.status') NOT IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED', 'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED')) THEN 'bad_status' END) IS NULL),
ch AS (
  SELECT file_name, min(received_at) AS first_at, max(received_at) AS last_at,
         bool_or(has_status) AS hs, arg_max_null(status, {'r': received_at, 'u': update_id}) FILTER (WHERE has_status) AS ns,
         bool_or(has_description) AS hd, arg_max_null(description, {'r': received_at, 'u': update_id}) FILTER (WHERE has_description) AS nd,
         bool_or(has_original_file_name) AS ho,
         arg_max_null(original_file_name, {'r': received_at, 'u': update_id}) FILTER (WHERE has_original_file_name) AS no
  FROM g GROUP BY file_name)
SELECT coalesce(l.file_name, ch.file_name) AS file_name,
       CASE WHEN coalesce(ho, false) THEN no ELSE l.original_file_name END AS original_file_name,
       CASE WHEN coalesce(hs, false) THEN ns ELSE l.status END AS status,
       CASE WHEN coalesce(hd, false) THEN nd ELSE l.description END AS description,
       coalesce(l.created, TIMESTAMP '2025-01-01 00:00:00') AS created,
       CASE WHEN ch.file_name IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE l.updated END AS updated
FROM file_ledger l FULL OUTER JOIN ch ON l.file_name = ch.file_name
