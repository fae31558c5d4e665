WITH e AS (
  SELECT s.file_name, s.position, s.id AS organization_id, s.qualification[i] AS q, i - 1 AS q_position
  FROM staged_resources s, unnest(range(1, coalesce(len(s.qualification), 0) + 1)) AS t(i)),
c AS (
  SELECT file_name, position, q_position, organization_id, q,
         coalesce(list_filter(list_transform(q.identifier, lambda x: x.value), lambda v: v IS NOT NULL)[1],
                  organization_id || '#' || CAST(q_position AS VARCHAR)) AS id
  FROM e WHERE q IS NOT NULL)
SELECT file_name, position, CAST(q_position AS INTEGER) AS q_position, q.period.start AS "start",
       q.period."end" AS "end", (CASE WHEN regexp_full_match(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) AS start_date, (CASE WHEN regexp_full_match(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) AS end_date,
       NOT ((q.period.start IS NOT NULL AND (CASE WHEN regexp_full_match(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period.start, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) IS NULL) OR (q.period."end" IS NOT NULL AND (CASE WHEN regexp_full_match(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(q.period."end", '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) IS NULL)) AS valid
FROM c
