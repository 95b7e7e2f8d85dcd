-- The gap-free daily table of enrolment, delivery and latency.
-- needs: calendar_days, flow_responses, enrollment_fact, message_daily_fact, session_latency
WITH active AS (
    SELECT day FROM message_daily_fact WHERE outbound_msgs > 0
    UNION
    SELECT min(response_ts)::DATE FROM flow_responses GROUP BY contact_id
), totals AS (
    SELECT c.day, coalesce(sum(COLUMNS('_msgs')), 0)::BIGINT
    FROM calendar_days c
    LEFT JOIN message_daily_fact f ON f.day = c.day
    WHERE c.day >= (SELECT min(day) FROM active) AND c.day <= (SELECT max(day) FROM active)
    GROUP BY c.day
)
SELECT md5(day::VARCHAR) AS id, day,
    (SELECT count(*) FROM enrollment_fact WHERE enroll_day <= totals.day) AS enrolled_cumulative,
    outbound_msgs,
    round_even(delivered_msgs / nullif(sent_msgs, 0) * 1000, 0) / 1000 AS message_success_rate,
    failed_msgs,
    round_even(failed_msgs / nullif(outbound_msgs, 0) * 1000, 0) / 1000 AS downtime_rate,
    (SELECT round_even(median(latency_seconds), 0) FROM session_latency s WHERE s.day = totals.day)
        AS median_latency_seconds,
    delivered_msgs, sent_msgs
FROM totals
