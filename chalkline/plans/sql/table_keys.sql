-- The key of every row of every chat table.
-- needs: flow_responses, latest_contacts, latest_messages, latest_statuses, latest_packages
-- needs: latest_response_pages, contact_profile, message_events, message_status, reply_sessions
-- needs: module_responses, lesson_completion, daily_kpis, kpis_daily_mart, module_completion
-- needs: lesson_completion_curve, contact_module_progress, module_progression
-- needs: learner_lesson_completion, enrollment_fact, message_daily_fact, session_latency
-- needs: calendar_days, dim_learner, dim_module
SELECT * FROM (
    SELECT 'flow_responses', id FROM flow_responses
    UNION ALL SELECT 'latest_contacts', id FROM latest_contacts
    UNION ALL SELECT 'latest_messages', id FROM latest_messages
    UNION ALL SELECT 'latest_statuses', row_hash FROM latest_statuses
    UNION ALL SELECT 'latest_packages', id FROM latest_packages
    UNION ALL SELECT 'latest_response_pages', page_id FROM latest_response_pages
    UNION ALL SELECT 'contact_profile', contact_id FROM contact_profile
    UNION ALL SELECT 'message_events', id FROM message_events
    UNION ALL SELECT 'message_status', id FROM message_status
    UNION ALL SELECT 'reply_sessions', id FROM reply_sessions
    UNION ALL SELECT 'module_responses', id FROM module_responses
    UNION ALL SELECT 'lesson_completion', id FROM lesson_completion
    UNION ALL SELECT 'daily_kpis', id FROM daily_kpis
    UNION ALL SELECT 'kpis_daily_mart', id FROM kpis_daily_mart
    UNION ALL SELECT 'module_completion', id FROM module_completion
    UNION ALL SELECT 'lesson_completion_curve', id FROM lesson_completion_curve
    UNION ALL SELECT 'contact_module_progress', id FROM contact_module_progress
    UNION ALL SELECT 'module_progression', id FROM module_progression
    UNION ALL SELECT 'learner_lesson_completion', id FROM learner_lesson_completion
    UNION ALL SELECT 'enrollment_fact', id FROM enrollment_fact
    UNION ALL SELECT 'message_daily_fact', id FROM message_daily_fact
    UNION ALL SELECT 'session_latency', id FROM session_latency
    UNION ALL SELECT 'dim_date', day::VARCHAR FROM calendar_days
    UNION ALL SELECT DISTINCT 'dim_month', strftime(day, '%Y-%m') FROM calendar_days
    UNION ALL SELECT 'dim_learner', learner_key FROM dim_learner
    UNION ALL SELECT 'dim_module', module_name FROM dim_module
) keys(table_name, k)
