-- Each module's post-test rate and mean progress per segment.
-- needs: contact_module_progress, learner_segments
SELECT segment_type, segment_value, module_name, count(*) AS started,
    count(*) FILTER (p.posttest_completed) AS posttest_completed,
    count(*) FILTER (p.posttest_completed) / count(*) AS posttest_rate,
    avg(lessons_completed) AS avg_lessons_completed
FROM contact_module_progress p
JOIN learner_segments USING (contact_id)
GROUP BY ALL
