-- Every row of the qualification table after the last load run, the resource that wrote it, and whether
-- the last run that held its organization still listed it.
WITH counting AS (
    SELECT * FROM load_batches WHERE id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY batch_id, id ORDER BY file_name DESC, position DESC) = 1
), elements AS (
    SELECT batch_id, file_name, position, id AS parent, i, qualification[i + 1] AS q
    FROM counting, unnest(range(len(qualification))) AS t(i)
), children AS (
    SELECT batch_id, file_name, position, parent, i,
           coalesce(list_filter(list_transform(q.identifier, lambda x: x.value), lambda x: x IS NOT NULL)[1], parent || '#' || i) AS id
    FROM elements WHERE q IS NOT NULL
), winners AS (
    SELECT * FROM children
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, file_name DESC, position DESC, i DESC, parent DESC) = 1
), last_run AS (
    SELECT id, max(batch_id) AS batch_id FROM counting GROUP BY id
), listed AS (
    SELECT DISTINCT c.parent, c.id FROM children c JOIN last_run l ON c.parent = l.id AND c.batch_id = l.batch_id
), final AS (
    SELECT id, parent AS organization_id, batch_id, file_name, position FROM winners
    UNION ALL
    SELECT q.id, q.organization_id, NULL, NULL, NULL
    FROM organization_qualification q LEFT JOIN winners w ON q.id = w.id WHERE w.id IS NULL
)
SELECT f.id, f.organization_id, f.batch_id, f.file_name, f.position,
       CASE WHEN l.id IS NOT NULL THEN s.id IS NOT NULL END AS listed
FROM final f
LEFT JOIN last_run l ON f.organization_id = l.id
LEFT JOIN listed s ON f.organization_id = s.parent AND f.id = s.id
