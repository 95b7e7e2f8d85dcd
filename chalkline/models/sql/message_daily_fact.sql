-- Message and delivery counts per learner and day.
-- needs: message_events, message_status
SELECT md5(coalesce(contact_id, '(unattributed)') || '-' || coalesce(day::VARCHAR, '')) AS id,
    contact_id, day,
    count(*) FILTER (direction = 'outbound') AS outbound_msgs,
    count(*) FILTER (direction = 'inbound') AS inbound_msgs,
    count(*) FILTER (status_rank >= 2) AS delivered_msgs,
    count(*) FILTER (status_rank >= 1) AS sent_msgs,
    count(*) FILTER (any_error) AS failed_msgs
FROM message_events e
LEFT JOIN message_status s ON s.message_id = if(direction = 'outbound', e.message_id, NULL)
GROUP BY contact_id, day
