SELECT 'staged_resources' AS source, id AS key, CAST(count(*) AS BIGINT) AS rows FROM staged_resources
GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'organization_qualification', id, CAST(count(*) AS BIGINT) FROM organization_qualification
GROUP BY id HAVING id IS NULL OR count(*) > 1
