-- What every data test finds.
-- needs: chat_tables, table_keys, check_timestamp_parse
WITH keys AS (
    SELECT table_name, k, count(*) AS copies FROM table_keys GROUP BY ALL
), found(table_name, check_name, failures) AS (
    SELECT table_name, 'key_not_null', coalesce(sum(copies) FILTER (k IS NULL), 0)::BIGINT
    FROM chat_tables LEFT JOIN keys USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT table_name, 'key_unique', count(k) FILTER (copies > 1)
    FROM chat_tables LEFT JOIN keys USING (table_name) GROUP BY table_name
    UNION ALL
    SELECT 'message_events', 'event_ts_not_null', count(*) - count(event_ts) FROM message_events
    UNION ALL
    SELECT 'message_events', 'direction_accepted', count(DISTINCT direction)
    FROM message_events WHERE direction NOT IN ('inbound', 'outbound')
    UNION ALL
    SELECT 'message_events', 'timestamp_parses', count(*) FROM check_timestamp_parse
    UNION ALL
    SELECT 'message_daily_fact', 'day_not_null', count(*) - count(day) FROM message_daily_fact
    UNION ALL
    SELECT 'enrollment_fact', 'enroll_day_not_null', count(*) - count(enroll_day) FROM enrollment_fact
    UNION ALL
    SELECT 'module_responses', 'module_name_accepted', count(DISTINCT module_name)
    FROM module_responses ANTI JOIN mini_module_map USING (module_name)
    UNION ALL
    SELECT 'reply_sessions', 'latency_non_negative', count(*)
    FROM reply_sessions WHERE latency_seconds < 0
    UNION ALL
    SELECT 'reply_sessions', 'latency_within_window', count(*)
    FROM reply_sessions WHERE latency_seconds > 3600
    UNION ALL
    SELECT 'reply_sessions', 'unmatched_inbound', count(*) - count(out_ts) FROM reply_sessions
)
SELECT table_name, check_name,
    if(check_name IN ('latency_within_window', 'unmatched_inbound'), 'warn', 'error') AS severity,
    failures, if(failures = 0, 'pass', severity) AS outcome
FROM found
