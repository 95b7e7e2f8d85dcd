-- Each county's new and cumulative enrolment on every calendar day.
-- needs: calendar_days, enrollment_fact, dim_learner
SELECT county, day, count(*) FILTER (enroll_day = day) AS newly_enrolled,
    count(*) FILTER (enroll_day <= day) AS enrolled_cumulative
FROM calendar_days, enrollment_fact
LEFT JOIN dim_learner USING (contact_id)
WHERE enroll_day IS NOT NULL
GROUP BY ALL
