SELECT id, coalesce(CAST(to_json(identifier) AS VARCHAR), 'null') AS identifier_json, coalesce(CAST(to_json(code) AS VARCHAR), 'null') AS code_json, period.start AS period_start,
       period."end" AS period_end, organization_id
FROM organization_qualification q
WHERE organization_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = q.organization_id)
