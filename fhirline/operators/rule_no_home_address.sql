SELECT file_name, position, (NOT coalesce(list_bool_or(list_transform(contact, lambda c: c.address.use IS NOT DISTINCT FROM 'home')), false)) AS ok FROM staged_resources
