SELECT q.id, q.organization_id, o.name AS organization_name, q.period."end" AS "end",
       CAST(date_diff('day', DATE '2025-01-01', q.period."end") AS INTEGER) AS days_left
FROM organization_qualification q LEFT JOIN organization o ON o.id = q.organization_id
WHERE q.period."end" BETWEEN DATE '2025-01-01' AND DATE '2025-01-01' + INTERVAL 90 DAY
