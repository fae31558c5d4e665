WITH b AS (SELECT * FROM staged_resources WHERE file_name IN (SELECT file_name FROM file_ledger WHERE status = 'INGESTION_SUCCESS')),
bad AS (SELECT count_if(id IS NULL OR coalesce(length(name) > 500, false) OR coalesce(length(description) > 500, false)
                        OR coalesce(length(resourceType) > 500, false)
                        OR coalesce(list_bool_or(list_transform(qualification, lambda q: (q.period.start IS NOT NULL AND (CASE WHEN regexp_full_match(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) IS NULL) OR (q.period."end" IS NOT NULL AND (CASE WHEN regexp_full_match(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) IS NULL))), false)) AS n
        FROM b)
SELECT file_name, CASE WHEN (SELECT n FROM bad) = 0 THEN 'LOAD_SUCCESS' ELSE 'LOAD_FAILED' END AS status,
       CAST(count(*) AS BIGINT) AS resources
FROM b GROUP BY file_name
