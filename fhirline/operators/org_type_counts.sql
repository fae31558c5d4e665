SELECT c.system AS system, c.code AS code, active, CAST(count(DISTINCT id) AS BIGINT) AS orgs FROM (
  SELECT id, active, unnest(t.coding) AS c FROM (SELECT id, active, unnest(type) AS t FROM organization))
GROUP BY ALL
