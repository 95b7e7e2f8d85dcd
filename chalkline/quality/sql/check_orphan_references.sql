-- Values that the table they relate to lacks.
-- needs: enrollment_fact, dim_learner, flow_responses, latest_packages, message_status
-- needs: message_events, lesson_completion, message_daily_fact, calendar_days
SELECT *, count(*) AS child_rows
FROM (
    SELECT 'enrollment_learner' AS relation, contact_id AS missing_value
    FROM enrollment_fact ANTI JOIN dim_learner USING (contact_id)
    UNION ALL
    SELECT 'exclusion_learner', contact_id
    FROM excluded_contacts ANTI JOIN dim_learner USING (contact_id)
    UNION ALL
    SELECT 'answer_package', package_id
    FROM flow_responses ANTI JOIN latest_packages p ON p.id = package_id
    UNION ALL
    SELECT 'status_message', message_id
    FROM message_status ANTI JOIN message_events USING (message_id)
    UNION ALL
    SELECT 'lesson_map', mini_module
    FROM lesson_completion ANTI JOIN mini_module_map USING (mini_module)
    UNION ALL
    SELECT 'message_day', day::VARCHAR FROM message_daily_fact ANTI JOIN calendar_days USING (day)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
