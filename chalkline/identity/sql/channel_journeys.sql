-- Where each user began each module, and how it ended.
-- needs: lesson_completion, contact_module_progress, resolve_identity, mentee_roles
WITH chat AS (
    SELECT user_id, module_name, min(start_date) AS first_virtual_on,
        bool_or(posttest_completed) AS passed
    FROM lesson_completion
    JOIN contact_module_progress USING (module_name, contact_id)
    JOIN resolve_identity USING (contact_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), visits AS (
    SELECT user_id, module_name, min(held_on) AS first_in_person_on,
        max(score) FILTER (kind = 'module_assessment') AS best_score,
        bool_or(kind = 'certification') AS has_certificate
    FROM training_records
    JOIN mentee_roles USING (mentee_id)
    WHERE module_name IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, module_name, first_virtual_on, first_in_person_on,
    CASE
        WHEN has_certificate IS NULL THEN 'virtual_only'
        WHEN passed IS NULL THEN 'in_person_only'
        WHEN first_virtual_on < first_in_person_on THEN 'virtual_first'
        WHEN first_in_person_on < first_virtual_on THEN 'in_person_first'
        ELSE 'hybrid'
    END AS journey,
    coalesce(passed, false) AS posttest_completed, best_score,
    coalesce(has_certificate, false) AS certified
FROM chat
FULL JOIN visits USING (user_id, module_name)
