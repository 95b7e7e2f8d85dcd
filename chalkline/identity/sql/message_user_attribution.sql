-- The users who held each message's number when it was sent.
-- needs: message_events, phone_registry
SELECT message_id, event_ts, count(DISTINCT r.user_id) AS holders,
    if(count(DISTINCT r.user_id) = 1, min(r.user_id), NULL) AS user_id
FROM message_events
LEFT JOIN phone_registry r ON phone_number = user_key AND valid_from <= event_ts
    AND event_ts < coalesce(valid_to, TIMESTAMP 'infinity')
GROUP BY message_id, event_ts
