WITH e AS (
  SELECT s.file_name, s.position, s.id AS organization_id, s.qualification[i] AS q, i - 1 AS q_position
  FROM staged_resources s, unnest(range(1, coalesce(len(s.qualification), 0) + 1)) AS t(i)),
c AS (
  SELECT file_name, position, q_position, organization_id, q,
         coalesce(list_filter(list_transform(q.identifier, lambda x: x.value), lambda v: v IS NOT NULL)[1],
                  organization_id || '#' || CAST(q_position AS VARCHAR)) AS id
  FROM e WHERE q IS NOT NULL)
SELECT file_name, position, CAST(q_position AS INTEGER) AS q_position, id, coalesce(CAST(to_json(q.identifier) AS VARCHAR), 'null') AS identifier_json,
       coalesce(CAST(to_json(q.code) AS VARCHAR), 'null') AS code_json, q.period.start AS period_start, q.period."end" AS period_end, organization_id
FROM c
