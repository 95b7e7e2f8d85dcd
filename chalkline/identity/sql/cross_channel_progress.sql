-- Where each user did each lesson of the modules that they have begun.
-- needs: lesson_completion, resolve_identity, mentee_roles
WITH work AS (
    SELECT user_id, mini_module, completed AS in_chat, false AS in_person, complete_date AS done_on
    FROM lesson_completion
    JOIN resolve_identity USING (contact_id)
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, mini_module, false, true, held_on
    FROM training_records
    JOIN mentee_roles USING (mentee_id)
    WHERE kind = 'training_session'
)
SELECT user_id, module_name, mini_module,
    CASE
        WHEN bool_or(in_chat) AND bool_or(in_person) THEN 'both'
        WHEN bool_or(in_chat) THEN 'virtual'
        WHEN bool_or(in_person) THEN 'in_person'
        ELSE 'outstanding'
    END AS status,
    min(done_on) AS first_done_on
FROM (SELECT DISTINCT user_id, module_name FROM work JOIN mini_module_map USING (mini_module))
JOIN mini_module_map USING (module_name)
LEFT JOIN work USING (user_id, mini_module)
GROUP BY ALL
