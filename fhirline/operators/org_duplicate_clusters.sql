WITH RECURSIVE p AS (
  SELECT DISTINCT i.system AS system, i.value AS value, id FROM (
    SELECT id, unnest(identifier) AS i FROM staged_resources WHERE id IS NOT NULL
    UNION ALL SELECT id, unnest(identifier) AS i FROM organization WHERE id IS NOT NULL)
  WHERE i.system IS NOT NULL AND i.value IS NOT NULL AND i.value <> ''),
e AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM p a JOIN p b ON a.system = b.system AND a.value = b.value AND a.id <> b.id),
r(id, other) AS (SELECT src, src FROM e UNION SELECT r.id, e.dst FROM r JOIN e ON r.other = e.src),
c AS (SELECT id, min(other) AS cluster FROM r GROUP BY id)
SELECT id, cluster, CAST(count(*) OVER (PARTITION BY cluster) AS BIGINT) AS size FROM c
