SELECT file_name, CAST(count(*) AS BIGINT) AS resources,
       CAST(count_if(NOT (coalesce(len(identifier) > 0, false) OR coalesce(name <> '', false))) AS BIGINT) AS org1,
       CAST(count_if(NOT (NOT coalesce(list_bool_or(list_transform(contact, lambda c: coalesce(list_bool_or(list_transform(c.telecom, lambda t: t.use IS NOT DISTINCT FROM 'home')), false))), false))) AS BIGINT) AS telecom,
       CAST(count_if(NOT (NOT coalesce(list_bool_or(list_transform(contact, lambda c: c.address.use IS NOT DISTINCT FROM 'home')), false))) AS BIGINT) AS address
FROM staged_resources GROUP BY file_name
