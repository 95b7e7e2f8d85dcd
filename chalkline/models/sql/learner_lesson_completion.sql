-- Lesson states with their labels.
-- needs: lesson_completion, lesson_labels
SELECT id, contact_id, module_name, mini_module, lesson_label, lesson_sort, completed
FROM lesson_completion
JOIN lesson_labels USING (module_name, mini_module)
