-- Messages that state a time which cannot be read.
-- needs: latest_messages, message_events
SELECT id AS message_id, "timestamp" AS raw_timestamp
FROM latest_messages
WHERE "timestamp" <> '' AND id IN (SELECT message_id FROM message_events WHERE event_ts IS NULL)
