-- The chat tables, whether each is restricted, and its parents.
SELECT * FROM (VALUES
    ('flow_responses', true, []),
    ('latest_contacts', true, []),
    ('latest_messages', true, []),
    ('latest_statuses', true, []),
    ('latest_packages', true, []),
    ('latest_response_pages', true, []),
    ('contact_profile', true, ['latest_contacts']),
    ('message_events', true, ['latest_messages', 'contact_profile']),
    ('message_status', true, ['latest_statuses']),
    ('reply_sessions', true, ['message_events']),
    ('module_responses', true, ['flow_responses', 'latest_packages']),
    ('lesson_completion', false, ['module_responses']),
    ('daily_kpis', false, ['message_events', 'message_status', 'reply_sessions', 'flow_responses']),
    ('kpis_daily_mart', false, ['daily_kpis']),
    ('module_completion', false, ['lesson_completion']),
    ('lesson_completion_curve', false, ['lesson_completion']),
    ('contact_module_progress', false, ['lesson_completion']),
    ('module_progression', false, ['module_responses']),
    ('learner_lesson_completion', false, ['lesson_completion']),
    ('enrollment_fact', false, ['flow_responses']),
    ('message_daily_fact', false, ['message_events', 'message_status']),
    ('session_latency', false, ['reply_sessions']),
    ('dim_date', false, []),
    ('dim_month', false, []),
    ('dim_learner', false, ['contact_profile']),
    ('dim_module', false, ['lesson_completion'])
) listed(table_name, restricted, parents)
