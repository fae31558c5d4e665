WITH b AS (SELECT id, resourceType, identifier, active, type, name, alias, description, contact FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, position DESC) AS rn
  FROM staged_resources WHERE id IS NOT NULL) WHERE rn = 1)),
j AS (
  SELECT coalesce(b.id, o.id) AS id, b.id IS NOT NULL AS in_batch, o.id IS NOT NULL AS stored,
    b.resourceType IS NOT DISTINCT FROM o.resourceType AS eq_resourceType,
    b.identifier IS NOT DISTINCT FROM o.identifier AS eq_identifier,
    b.active IS NOT DISTINCT FROM o.active AS eq_active,
    b.type IS NOT DISTINCT FROM o.type AS eq_type,
    b.name IS NOT DISTINCT FROM o.name AS eq_name,
    b.alias IS NOT DISTINCT FROM o.alias AS eq_alias,
    b.description IS NOT DISTINCT FROM o.description AS eq_description,
    b.contact IS NOT DISTINCT FROM o.contact AS eq_contact
  FROM b FULL OUTER JOIN organization o ON b.id = o.id)
SELECT change, CAST(count(*) AS BIGINT) AS orgs FROM (
  SELECT CASE WHEN NOT in_batch THEN 'kept' WHEN NOT stored THEN 'inserted'
              WHEN eq_resourceType AND eq_identifier AND eq_active AND eq_type AND eq_name AND eq_alias
                   AND eq_description AND eq_contact THEN 'unchanged' ELSE 'updated' END AS change FROM j)
GROUP BY change
