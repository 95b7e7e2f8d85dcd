-- Values that are not on their lists.
-- needs: message_events, module_responses, latest_statuses
SELECT *, count(*) AS row_count
FROM (
    SELECT 'message_events' AS table_name, 'direction' AS column_name, direction AS bad_value
    FROM message_events WHERE direction NOT IN ('inbound', 'outbound')
    UNION ALL
    SELECT 'module_responses', 'module_name', module_name
    FROM module_responses ANTI JOIN mini_module_map USING (module_name)
    UNION ALL
    SELECT 'latest_statuses', 'status', status
    FROM latest_statuses WHERE status NOT IN ('sent', 'delivered', 'read', 'failed')
    UNION ALL
    SELECT 'phone_captures', 'source_channel', source_channel
    FROM phone_captures WHERE source_channel NOT IN ('virtual', 'in_person', 'both')
    UNION ALL
    SELECT 'phone_captures', 'verification_status', verification_status
    FROM phone_captures
    WHERE verification_status NOT IN ('unverified', 'verified_whatsapp', 'verified_in_person')
    UNION ALL
    SELECT 'phone_captures', 'change_reason', change_reason
    FROM phone_captures
    WHERE change_reason NOT IN ('new_number', 'new_account', 'correction', 'device_change')
)
GROUP BY ALL
