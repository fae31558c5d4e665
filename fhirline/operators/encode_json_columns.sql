SELECT id, coalesce(CAST(to_json(identifier) AS VARCHAR), 'null') AS identifier_json, coalesce(CAST(to_json(type) AS VARCHAR), 'null') AS type_json, coalesce(CAST(to_json(contact) AS VARCHAR), 'null') AS contact_json FROM organization
