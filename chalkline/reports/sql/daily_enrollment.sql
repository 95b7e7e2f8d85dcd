-- New and cumulative enrolment on each day with any.
-- needs: enrollment_fact
SELECT enroll_day AS day, count(*) AS newly_enrolled,
    (sum(count(*)) OVER (ORDER BY enroll_day))::BIGINT AS enrolled_cumulative
FROM enrollment_fact
WHERE enroll_day IS NOT NULL
GROUP BY enroll_day
