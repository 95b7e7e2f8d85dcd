-- Questions that a lesson flow requires without declaring them, or declares without any answer.
-- needs: latest_packages, package_classification, module_responses
WITH declared AS (
    SELECT DISTINCT id AS package_id,
        unnest(flatten(json_keys(
            if(json_valid(attributes), attributes, '{}'), '$.resources[*].schema.questions')))
            AS question_key
    FROM latest_packages
), answered AS (
    SELECT package_id, question_key, count(DISTINCT contact_id) AS contacts
    FROM module_responses
    WHERE contact_id IS NOT NULL
    GROUP BY ALL
)
SELECT package_id, question_key, mini_module,
    if(contacts IS NULL, 'unanswered', 'undeclared') AS finding,
    coalesce(contacts, 0) AS answered_contacts
FROM declared
FULL JOIN answered USING (package_id, question_key)
JOIN package_classification USING (package_id)
WHERE (declared.question_key IS NULL OR contacts IS NULL) AND mini_module IS NOT NULL AND NOT is_denied
