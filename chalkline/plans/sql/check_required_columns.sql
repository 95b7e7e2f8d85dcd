-- Nulls and repeats in the required columns of the chat tables and the lookups.
-- needs: message_events, module_responses, lesson_completion, dim_learner, daily_kpis, kpis_daily_mart
-- needs: message_daily_fact, module_completion, lesson_completion_curve, session_latency, module_progression
-- needs: contact_module_progress, learner_lesson_completion, enrollment_fact
WITH tested(table_name, column_name, is_unique, found) AS (
    SELECT 'message_events', 'event_ts', false, list(event_ts::VARCHAR) FROM message_events
    UNION ALL SELECT 'module_responses', 'module_name', false, list(module_name) FROM module_responses
    UNION ALL SELECT 'lesson_completion', 'contact_id', false, list(contact_id) FROM lesson_completion
    UNION ALL SELECT 'dim_learner', 'contact_id', true, list(contact_id) FROM dim_learner
    UNION ALL SELECT 'daily_kpis', 'day', true, list(day::VARCHAR) FROM daily_kpis
    UNION ALL SELECT 'kpis_daily_mart', 'day', true, list(day::VARCHAR) FROM kpis_daily_mart
    UNION ALL SELECT 'message_daily_fact', 'day', false, list(day::VARCHAR) FROM message_daily_fact
    UNION ALL SELECT 'module_completion', 'day', false, list(day::VARCHAR) FROM module_completion
    UNION ALL SELECT 'module_completion', 'module_name', false, list(module_name) FROM module_completion
    UNION ALL SELECT 'lesson_completion_curve', 'day', false, list(day::VARCHAR) FROM lesson_completion_curve
    UNION ALL SELECT 'lesson_completion_curve', 'module_name', false, list(module_name) FROM lesson_completion_curve
    UNION ALL SELECT 'lesson_completion_curve', 'mini_module', false, list(mini_module) FROM lesson_completion_curve
    UNION ALL SELECT 'session_latency', 'day', false, list(day::VARCHAR) FROM session_latency
    UNION ALL SELECT 'session_latency', 'latency_seconds', false, list(latency_seconds::VARCHAR) FROM session_latency
    UNION ALL SELECT 'module_progression', 'module_name', false, list(module_name) FROM module_progression
    UNION ALL SELECT 'module_progression', 'lessons_completed', false, list(lessons_completed::VARCHAR)
        FROM module_progression
    UNION ALL SELECT 'contact_module_progress', 'contact_id', false, list(contact_id) FROM contact_module_progress
    UNION ALL SELECT 'contact_module_progress', 'module_name', false, list(module_name) FROM contact_module_progress
    UNION ALL SELECT 'learner_lesson_completion', 'contact_id', false, list(contact_id) FROM learner_lesson_completion
    UNION ALL SELECT 'learner_lesson_completion', 'module_name', false, list(module_name)
        FROM learner_lesson_completion
    UNION ALL SELECT 'enrollment_fact', 'contact_id', true, list(contact_id) FROM enrollment_fact
    UNION ALL SELECT 'enrollment_fact', 'enroll_day', false, list(enroll_day::VARCHAR) FROM enrollment_fact
    UNION ALL SELECT 'cadre_map', 'cadre_raw', true, list(cadre_raw) FROM cadre_map
    UNION ALL SELECT 'excluded_contacts', 'contact_id', false, list(contact_id) FROM excluded_contacts
    UNION ALL SELECT 'mini_module_map', 'mini_module', true, list(mini_module) FROM mini_module_map
), counted AS (
    SELECT *, 'not_null' AS check_name, len(found) - list_count(found) AS n FROM tested
    UNION ALL
    SELECT *, 'unique', len([copies FOR copies IN map_values(list_histogram(found)) IF copies > 1])
    FROM tested
    WHERE is_unique
)
SELECT table_name, column_name, check_name, coalesce(len(found), 0) AS rows_checked,
    coalesce(n, 0) AS failures, if(n > 0, 'error', 'pass') AS outcome
FROM counted
