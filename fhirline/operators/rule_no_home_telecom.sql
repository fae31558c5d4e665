SELECT file_name, position, (NOT coalesce(list_bool_or(list_transform(contact, lambda c: coalesce(list_bool_or(list_transform(c.telecom, lambda t: t.use IS NOT DISTINCT FROM 'home')), false))), false)) AS ok FROM staged_resources
