SELECT file_name, position, (coalesce(len(identifier) > 0, false) OR coalesce(name <> '', false)) AS ok FROM staged_resources
