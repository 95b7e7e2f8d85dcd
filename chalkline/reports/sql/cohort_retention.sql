-- The share of each weekly cohort that is active in each later week.
-- needs: flow_responses, enrollment_fact
WITH cohorts AS (
    SELECT contact_id, date_trunc('week', enroll_day)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', enroll_day)) AS cohort_size
    FROM enrollment_fact
)
SELECT cohort_week, ((response_ts::DATE - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT contact_id) AS active_learners, cohort_size,
    count(DISTINCT contact_id) / cohort_size AS retention_rate
FROM flow_responses
JOIN cohorts USING (contact_id)
WHERE response_ts IS NOT NULL
GROUP BY cohort_week, weeks_since, cohort_size
