-- Shared numbers, dormant numbers and double counting as of 2027-01-06.
-- needs: phone_registry, resolve_identity, message_events
SELECT user_id, last_activity_at,
    coalesce(last_activity_at < TIMESTAMP '2027-01-06' - INTERVAL 90 DAY, true) AS is_dormant,
    coalesce(is_shared_device, false) OR holders > 1 AS is_shared,
    linked_contacts, linked_contacts >= 2 AS is_double_counted
FROM (
    SELECT *, count(*) OVER (PARTITION BY phone_number) AS holders,
        (SELECT max(event_ts) FROM message_events
            WHERE direction = 'inbound' AND user_key = r.phone_number
                AND event_ts < TIMESTAMP '2027-01-06') AS last_activity_at,
        (SELECT count(*) FROM resolve_identity l WHERE l.user_id = r.user_id) AS linked_contacts
    FROM phone_registry r
    WHERE is_active
)
