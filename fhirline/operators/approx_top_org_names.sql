SELECT name, CAST(count(*) AS BIGINT) AS rows FROM staged_resources WHERE name IS NOT NULL
GROUP BY name ORDER BY rows DESC, name LIMIT 20
