WITH p AS (
  SELECT DISTINCT i.system AS system, i.value AS value, id FROM (
    SELECT id, unnest(identifier) AS i FROM staged_resources WHERE id IS NOT NULL
    UNION ALL SELECT id, unnest(identifier) AS i FROM organization WHERE id IS NOT NULL)
  WHERE i.system IS NOT NULL AND i.value IS NOT NULL AND i.value <> '')
SELECT system, value, CAST(count(*) AS BIGINT) AS orgs, list_sort(list(id)) AS ids FROM p
GROUP BY system, value HAVING count(*) >= 2
