SELECT file_name, CAST(count(*) AS BIGINT) AS resources,
       CAST(count_if(id IS NULL) AS BIGINT) AS no_id,
       CAST(count_if(identifier IS NULL OR len(identifier) = 0) AS BIGINT) AS no_identifier,
       CAST(count_if(name IS NULL OR name = '') AS BIGINT) AS no_name,
       CAST(count_if(contact IS NULL OR len(contact) = 0) AS BIGINT) AS no_contact,
       CAST(count_if(active IS NULL) AS BIGINT) AS no_active,
       CAST(count_if(coalesce(len(qualification) > 0, false)) AS BIGINT) AS with_qualification
FROM staged_resources GROUP BY file_name
