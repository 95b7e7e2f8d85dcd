-- Contacts by their finished lessons under both completion rules.
-- needs: contact_module_progress, pooled_progress
SELECT module_name, v.lessons_completed AS variant_lessons, p.lessons_completed AS pooled_lessons,
    count(*) AS contacts
FROM contact_module_progress v
JOIN pooled_progress p USING (module_name, contact_id)
GROUP BY ALL
