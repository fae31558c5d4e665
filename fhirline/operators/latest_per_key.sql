SELECT file_name, position, id, resourceType AS resource_type, coalesce(CAST(to_json(identifier) AS VARCHAR), 'null') AS identifier_json, active,
       coalesce(CAST(to_json(type) AS VARCHAR), 'null') AS type_json, name, alias, description, coalesce(CAST(to_json(contact) AS VARCHAR), 'null') AS contact_json,
       coalesce(CAST(to_json(qualification) AS VARCHAR), 'null') AS qualification_json
FROM (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, position DESC,
    CAST(to_json({'resourceType': resourceType, 'id': id, 'identifier': identifier, 'active': active, 'type': type, 'name': name,
    'alias': alias, 'description': description, 'contact': contact, 'qualification': qualification}) AS VARCHAR) DESC) AS rn
  FROM staged_resources WHERE id IS NOT NULL) WHERE rn = 1)
