SELECT file_name, position, p.field AS field, p.text AS text FROM (
  SELECT file_name, position, unnest(list_concat(coalesce(flatten(list_transform(identifier, lambda x: [{'field': 'identifier.period.start', 'text': x.period.start}, {'field': 'identifier.period.end', 'text': x.period."end"}])), []), coalesce(flatten(list_transform(contact, lambda x: [{'field': 'contact.period.start', 'text': x.period.start}, {'field': 'contact.period.end', 'text': x.period."end"}])), []), coalesce(flatten(list_transform(contact, lambda y: coalesce(flatten(list_transform(y.name, lambda x: [{'field': 'contact.name.period.start', 'text': x.period.start}, {'field': 'contact.name.period.end', 'text': x.period."end"}])), []))), []), coalesce(flatten(list_transform(contact, lambda y: coalesce(flatten(list_transform(y.telecom, lambda x: [{'field': 'contact.telecom.period.start', 'text': x.period.start}, {'field': 'contact.telecom.period.end', 'text': x.period."end"}])), []))), []), coalesce(flatten(list_transform(list_filter(contact, lambda c: c.address IS NOT NULL), lambda x: [{'field': 'contact.address.period.start', 'text': x.address.period.start}, {'field': 'contact.address.period.end', 'text': x.address.period."end"}])), []), coalesce(flatten(list_transform(qualification, lambda x: [{'field': 'qualification.period.start', 'text': x.period.start}, {'field': 'qualification.period.end', 'text': x.period."end"}])), []), coalesce(flatten(list_transform(qualification, lambda y: coalesce(flatten(list_transform(y.identifier, lambda x: [{'field': 'qualification.identifier.period.start', 'text': x.period.start}, {'field': 'qualification.identifier.period.end', 'text': x.period."end"}])), []))), []))) AS p
  FROM staged_resources)
WHERE (p.text IS NOT NULL AND (CASE WHEN regexp_full_match(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$') THEN CAST(try_strptime(regexp_extract(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 1) || '-' || (CASE WHEN regexp_extract(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) = '' THEN '01' ELSE regexp_extract(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 2) END) || '-' || (CASE WHEN regexp_extract(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) = '' THEN '01' ELSE regexp_extract(p.text, '^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?$', 3) END), '%Y-%m-%d') AS DATE) END) IS NULL)
