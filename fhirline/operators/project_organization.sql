SELECT file_name, position, id, resourceType AS resource_type, coalesce(CAST(to_json(identifier) AS VARCHAR), 'null') AS identifier_json, active,
       coalesce(CAST(to_json(type) AS VARCHAR), 'null') AS type_json, name, alias, description, coalesce(CAST(to_json(contact) AS VARCHAR), 'null') AS contact_json
FROM staged_resources
