-- The learners whom the completion model scores, with their split and label.
-- needs: lesson_completion, contact_module_progress
SELECT module_name, contact_id, min(l.start_date) AS start_date,
    if(min(l.start_date) < DATE '2026-10-01', 'train', 'test') AS split, posttest_completed AS label
FROM lesson_completion l
JOIN contact_module_progress USING (module_name, contact_id)
WHERE l.start_date IS NOT NULL
    AND module_name IN (SELECT module_name FROM contact_module_progress WHERE posttest_completed)
GROUP BY module_name, contact_id, posttest_completed
