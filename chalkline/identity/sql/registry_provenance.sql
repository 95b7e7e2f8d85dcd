-- Where each registry row comes from, and its number's last chat activity before 2027-01-06.
-- needs: phone_observations, message_events
SELECT md5(user_id || '-' || epoch_us(min(captured_at))) AS phone_registry_id, user_id,
    min(captured_at) AS valid_from, count(*) AS observations,
    first(record_source ORDER BY captured_at) AS record_source, arg_max(notes, captured_at) AS notes,
    min(received_at) AS created_at, max(received_at) AS updated_at,
    (SELECT max(event_ts) FROM message_events
        WHERE direction = 'inbound' AND user_key = o.phone_number
            AND event_ts < TIMESTAMP '2027-01-06') AS last_activity_at
FROM phone_observations o
GROUP BY user_id, phone_number, run
