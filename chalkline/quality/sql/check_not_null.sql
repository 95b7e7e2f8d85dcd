-- Rows that lack their key or a required value.
-- needs: latest_contacts, latest_messages, latest_statuses, latest_packages, latest_response_pages
-- needs: message_events, message_daily_fact, enrollment_fact
SELECT 'message_events' AS table_name, 'event_ts' AS column_name, id AS row_id
FROM message_events WHERE event_ts IS NULL
UNION ALL SELECT 'message_daily_fact', 'day', id FROM message_daily_fact WHERE day IS NULL
UNION ALL SELECT 'enrollment_fact', 'enroll_day', id FROM enrollment_fact WHERE enroll_day IS NULL
UNION ALL SELECT 'latest_contacts', 'id', NULL FROM latest_contacts WHERE id IS NULL
UNION ALL SELECT 'latest_messages', 'id', NULL FROM latest_messages WHERE id IS NULL
UNION ALL SELECT 'latest_statuses', 'row_hash', NULL FROM latest_statuses WHERE row_hash IS NULL
UNION ALL SELECT 'latest_packages', 'id', NULL FROM latest_packages WHERE id IS NULL
UNION ALL
SELECT 'latest_response_pages', 'page_id', NULL FROM latest_response_pages WHERE page_id IS NULL
