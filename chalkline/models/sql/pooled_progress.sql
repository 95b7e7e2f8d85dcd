-- Each contact's finished lessons per module when a lesson's variants pool their questions.
-- needs: module_responses
WITH attempts AS (
    SELECT module_name, mini_module, contact_id, list(DISTINCT question_key) AS answered
    FROM module_responses
    WHERE mini_module IS NOT NULL
    GROUP BY ALL
), asked AS (
    SELECT module_name, mini_module, list_distinct(flatten(list(answered))) AS questions
    FROM attempts
    GROUP BY ALL
)
SELECT module_name, contact_id,
    count(*) FILTER (list_has_all(answered, questions)) AS lessons_completed
FROM attempts
JOIN asked USING (module_name, mini_module)
GROUP BY ALL
