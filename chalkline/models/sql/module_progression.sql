-- Contacts per module and number of finished lessons.
-- needs: pooled_progress
SELECT md5(module_name || '-' || lessons_completed) AS id, module_name, lessons_completed,
    count(*) AS contacts
FROM pooled_progress
GROUP BY module_name, lessons_completed
