SELECT update_id, emitted_at, received_at, (epoch_us(received_at) - epoch_us(emitted_at)) / 1000000.0 AS delay_seconds
FROM (SELECT update_id, arg_min(emitted_at, received_at) AS emitted_at, min(received_at) AS received_at, arg_min(payload, received_at) AS payload FROM status_updates GROUP BY update_id) WHERE epoch_us(received_at) - epoch_us(emitted_at) > 600000000
