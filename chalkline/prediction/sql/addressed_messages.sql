-- The messages that the delivery model scores, with their split and label.
-- needs: message_events, message_status
SELECT message_id, day, if(day < DATE '2026-10-01', 'train', 'test') AS split,
    coalesce(any_error, false) AS label
FROM message_events
LEFT JOIN message_status USING (message_id)
WHERE direction = 'outbound' AND day IS NOT NULL AND user_key <> ''
