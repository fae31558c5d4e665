-- For every hour and stage, the files whose latest good change before the hour's end leaves them waiting.
WITH once AS (
    SELECT * FROM status_updates
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at, emitted_at, payload) = 1
), good AS (
    SELECT update_id, emitted_at, json_extract_string(payload, '$.file_name') AS file_name, json_extract_string(payload, '$.status') AS status
    FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM once)
    WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.file_name') = 'VARCHAR' AND json_extract_string(payload, '$.file_name') <> ''
      AND json_type(payload, '$.status') = 'VARCHAR' AND json_extract_string(payload, '$.status') IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED',
          'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED')
), held AS (
    SELECT status, emitted_at, lead(emitted_at) OVER (PARTITION BY file_name ORDER BY emitted_at, update_id) AS until FROM good
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(emitted_at)), date_trunc('hour', max(emitted_at)), INTERVAL 1 HOUR)) AS hour FROM good
), stages(stage, waits_for) AS (VALUES ('validation', 'UPLOAD_SUCCESS'), ('ingestion', 'VALIDATION_SUCCESS'), ('load', 'INGESTION_SUCCESS'))
SELECT hour, stage, count(held.status) AS waiting
FROM hours CROSS JOIN stages
LEFT JOIN held ON status = waits_for AND emitted_at < hour + INTERVAL 1 HOUR AND (until IS NULL OR until >= hour + INTERVAL 1 HOUR)
GROUP BY ALL
