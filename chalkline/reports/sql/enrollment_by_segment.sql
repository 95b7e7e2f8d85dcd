-- Enrolled contacts per segment.
-- needs: enrollment_fact, learner_segments
SELECT segment_type, segment_value, count(*) AS enrolled, count(*) FILTER (is_excluded) AS excluded,
    min(enroll_day) AS first_enroll_day, max(enroll_day) AS last_enroll_day
FROM enrollment_fact
JOIN learner_segments USING (contact_id)
GROUP BY ALL
