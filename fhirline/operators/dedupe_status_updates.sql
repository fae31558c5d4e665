SELECT update_id, arg_min(emitted_at, received_at) AS emitted_at, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM status_updates GROUP BY update_id
