-- The headline metrics over the whole history.
-- needs: enrollment_fact, message_daily_fact, session_latency, contact_module_progress
SELECT 'enrolled_users' AS metric, NULL::VARCHAR AS module_name, count(*)::DOUBLE AS value,
    count(*) AS base
FROM enrollment_fact
UNION ALL
SELECT 'message_success_rate', NULL, sum(delivered_msgs) / nullif(sum(sent_msgs), 0),
    coalesce(sum(sent_msgs), 0)::BIGINT
FROM message_daily_fact
UNION ALL
SELECT 'downtime_rate', NULL, sum(failed_msgs) / nullif(sum(outbound_msgs), 0),
    coalesce(sum(outbound_msgs), 0)::BIGINT
FROM message_daily_fact
UNION ALL
SELECT 'median_latency_seconds', NULL, median(latency_seconds), count(*) FROM session_latency
UNION ALL
SELECT 'posttest_completion_rate', module_name, count(*) FILTER (posttest_completed) / count(*),
    count(*)
FROM contact_module_progress
GROUP BY module_name
UNION ALL
SELECT 'completion_rate', module_name, count(*) FILTER (lessons_completed = lessons) / count(*),
    count(*)
FROM contact_module_progress
JOIN (SELECT module_name, count(DISTINCT mini_module) AS lessons FROM lesson_completion GROUP BY 1)
    USING (module_name)
GROUP BY module_name
