-- Each message with its direction, time and learner.
-- needs: latest_messages, phone_directory
WITH typed AS (
    SELECT id AS message_id, if(_vnd IS NULL, 'inbound', 'outbound') AS direction,
        regexp_replace(
            if(_vnd IS NULL,
                coalesce(if(json_valid(contacts), contacts, '[]')->>'$[0].wa_id', ''), to_phone),
            '[^0-9]', '', 'g') AS user_key,
        $epoch_time AS event_ts
    FROM (SELECT *, "timestamp" AS raw_time FROM latest_messages WHERE id IS NOT NULL)
)
SELECT md5(message_id) AS id, message_id, direction, user_key, contact_id, event_ts,
    event_ts::DATE AS day
FROM typed
LEFT JOIN phone_directory ON phone_key = user_key
