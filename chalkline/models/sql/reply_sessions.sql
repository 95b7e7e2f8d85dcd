-- Each inbound message with the first reply on its phone.
-- needs: message_events
SELECT *, epoch_ms(out_ts) // 1000 - epoch_ms(in_ts) // 1000 AS latency_seconds
FROM (
    SELECT id, day, user_key, contact_id, event_ts AS in_ts,
        (SELECT min(reply.event_ts) FROM message_events reply
            WHERE reply.direction = 'outbound' AND reply.user_key = asked.user_key
                AND reply.event_ts >= asked.event_ts) AS out_ts
    FROM message_events asked
    WHERE direction = 'inbound' AND event_ts IS NOT NULL AND user_key <> ''
)
