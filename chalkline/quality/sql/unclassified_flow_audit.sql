-- Answered flows that reach no lesson.
-- needs: flow_responses, package_classification
SELECT a.package_id, package_title,
    CASE
        WHEN p.package_id IS NULL THEN 'unknown_package'
        WHEN is_denied THEN 'denied'
        WHEN module_name IS NULL THEN 'no_module'
        ELSE 'no_lesson'
    END AS reason,
    count(*) AS answers, count(DISTINCT contact_id) AS contacts, max(response_ts) AS last_answer_ts
FROM flow_responses a
LEFT JOIN package_classification p ON p.package_id = a.package_id
WHERE mini_module IS NULL OR is_denied
GROUP BY ALL
