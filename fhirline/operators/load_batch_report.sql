WITH r AS (
  SELECT DISTINCT batch_id, file_name, position, id, qualification FROM load_batches WHERE id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY batch_id, id ORDER BY file_name DESC NULLS LAST, position DESC NULLS LAST) = 1),
p AS (SELECT DISTINCT batch_id, id FROM r),
pn AS (SELECT batch_id, id, row_number() OVER (PARTITION BY id ORDER BY batch_id) = 1
         AND NOT EXISTS (SELECT 1 FROM organization o WHERE o.id = p.id) AS fresh FROM p),
q AS (SELECT batch_id, file_name, position, id, i - 1 AS n, qualification[i] AS q
      FROM (SELECT *, unnest(range(1, len(qualification) + 1)) AS i FROM r)),
c AS (SELECT batch_id, id AS parent, coalesce(list_filter(list_transform(q.identifier, lambda x: x.value), lambda v: v IS NOT NULL)[1],
                                              id || '#' || n) AS child, file_name, position, n FROM q WHERE q IS NOT NULL),
w AS (SELECT batch_id, child, parent FROM c QUALIFY row_number() OVER (PARTITION BY batch_id, child
      ORDER BY file_name DESC NULLS LAST, position DESC NULLS LAST, n DESC, parent DESC) = 1),
h AS (SELECT *, lag(parent) OVER (PARTITION BY child ORDER BY batch_id) AS held_by FROM w),
m AS (SELECT batch_id, CASE WHEN held_by IS NOT NULL THEN held_by <> parent
        ELSE child IN (SELECT id FROM organization_qualification WHERE id IS NOT NULL)
         AND NOT EXISTS (SELECT 1 FROM organization_qualification s WHERE s.id = h.child AND s.organization_id = h.parent) END AS moved FROM h)
SELECT b.batch_id,
       (SELECT count(*) FROM pn WHERE pn.batch_id = b.batch_id AND fresh) AS inserted,
       (SELECT count(*) FROM pn WHERE pn.batch_id = b.batch_id AND NOT fresh) AS updated,
       (SELECT count(*) FROM m WHERE m.batch_id = b.batch_id) AS children_written,
       (SELECT count(*) FROM m WHERE m.batch_id = b.batch_id AND moved) AS children_moved
FROM (SELECT DISTINCT batch_id FROM load_batches) b
