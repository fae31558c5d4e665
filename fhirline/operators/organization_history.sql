WITH r AS (
  SELECT id, file_name, position, name, active,
         try_strptime(regexp_extract(file_name, '^[^_]+_[^_]+_.+_(\d{14})(?:-[0-9a-f]{16})?\.[^.]+$', 1), '%Y%m%d%H%M%S') AS t,
         to_json({'resourceType': resourceType, 'id': id, 'identifier': identifier, 'active': active, 'type': type, 'name': name,
                  'alias': alias, 'description': description, 'contact': contact, 'qualification': qualification})::VARCHAR AS j,
         to_json({'resourceType': resourceType, 'identifier': identifier, 'active': active, 'type': type, 'name': name,
                  'alias': alias, 'description': description, 'contact': contact})::VARCHAR AS d
  FROM staged_resources WHERE id IS NOT NULL),
s AS (SELECT * FROM r WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, file_name ORDER BY position DESC, j DESC) = 1),
n AS (SELECT *, d IS DISTINCT FROM lag(d) OVER (PARTITION BY id ORDER BY t, file_name) AS starts FROM s),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY id ORDER BY t, file_name) AS version FROM n),
g AS (SELECT id, version, min(t) AS valid_from, first(file_name ORDER BY t, file_name) AS file_name, count(*) AS submissions,
             first(name ORDER BY t, file_name) AS name, first(active ORDER BY t, file_name) AS active
      FROM v GROUP BY id, version)
SELECT id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, file_name,
       CAST(submissions AS BIGINT) AS submissions, name, active
FROM g
