SELECT registry_id AS id, process, subprocess FROM process_registry
