-- Each lesson's completion per segment.
-- needs: learner_lesson_completion, learner_segments
SELECT segment_type, segment_value, module_name, mini_module, lesson_label, lesson_sort,
    count(*) AS started, count(*) FILTER (l.completed) AS completed,
    count(*) FILTER (l.completed) / count(*) AS completion_rate
FROM learner_lesson_completion l
JOIN learner_segments USING (contact_id)
GROUP BY ALL
