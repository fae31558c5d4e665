WITH v AS (
  SELECT file_name, count_if(NOT (coalesce(len(identifier) > 0, false) OR coalesce(name <> '', false))) AS org1, count_if(NOT (NOT coalesce(list_bool_or(list_transform(contact, lambda c: coalesce(list_bool_or(list_transform(c.telecom, lambda t: t.use IS NOT DISTINCT FROM 'home')), false))), false))) AS telecom,
         count_if(NOT (NOT coalesce(list_bool_or(list_transform(contact, lambda c: c.address.use IS NOT DISTINCT FROM 'home')), false))) AS address
  FROM staged_resources GROUP BY file_name),
d AS (
  SELECT file_name, CASE
    WHEN org1 > 0 THEN 'org-1: The organization SHALL at least have a name or an identifier, and possibly more than one'
    WHEN telecom > 0 THEN 'The telecom of an organization can never be of use <home>'
    WHEN address > 0 THEN 'The address of an organization can never be of use <home>'
    ELSE 'Validated successfully' END AS description
  FROM v)
SELECT file_name, description = 'Validated successfully' AS validated, description FROM d
