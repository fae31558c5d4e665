SELECT 'staged_resources' AS source, file_name, position, c AS "column", 'too_long' AS problem FROM (
  SELECT file_name, position, unnest(list_filter([
    CASE WHEN coalesce(length(id) > 500, false) THEN 'id' END,
    CASE WHEN coalesce(length(resourceType) > 500, false) THEN 'resourceType' END,
    CASE WHEN coalesce(length(name) > 500, false) THEN 'name' END,
    CASE WHEN coalesce(length(description) > 500, false) THEN 'description' END,
    CASE WHEN coalesce(list_bool_or(list_transform(qualification, lambda q: coalesce(length(q.code.text) > 500, false))), false) THEN 'qualification.code.text' END,
    CASE WHEN coalesce(list_bool_or(list_transform(qualification, lambda q: coalesce(list_bool_or(list_transform(q.code.coding, lambda c: coalesce(length(c.system) > 500, false))), false))), false) THEN 'qualification.code.coding.system' END,
    CASE WHEN coalesce(list_bool_or(list_transform(qualification, lambda q: coalesce(list_bool_or(list_transform(q.code.coding, lambda c: coalesce(length(c.version) > 500, false))), false))), false) THEN 'qualification.code.coding.version' END,
    CASE WHEN coalesce(list_bool_or(list_transform(qualification, lambda q: coalesce(list_bool_or(list_transform(q.code.coding, lambda c: coalesce(length(c.code) > 500, false))), false))), false) THEN 'qualification.code.coding.code' END,
    CASE WHEN coalesce(list_bool_or(list_transform(qualification, lambda q: coalesce(list_bool_or(list_transform(q.code.coding, lambda c: coalesce(length(c.display) > 500, false))), false))), false) THEN 'qualification.code.coding.display' END], lambda x: x IS NOT NULL)) AS c
  FROM staged_resources)
UNION ALL
SELECT 'file_ledger', file_name, CAST(NULL AS BIGINT), c.col, c.problem FROM (
  SELECT file_name, unnest(list_filter([
    CASE WHEN status IS NOT NULL AND status NOT IN ('UPLOAD_SUCCESS', 'UPLOAD_FAILED', 'VALIDATION_SUCCESS', 'VALIDATION_FAILED', 'INGESTION_SUCCESS', 'INGESTION_FAILED', 'LOAD_SUCCESS', 'LOAD_FAILED') THEN {'col': 'status', 'problem': 'not_in_enum'} END,
    CASE WHEN coalesce(length(file_name) > 500, false) THEN {'col': 'file_name', 'problem': 'too_long'} END,
    CASE WHEN coalesce(length(original_file_name) > 500, false) THEN {'col': 'original_file_name', 'problem': 'too_long'} END],
    lambda x: x IS NOT NULL)) AS c
  FROM file_ledger)
