-- The answers of curriculum flows with their labels.
-- needs: flow_responses, package_classification
SELECT id, mini_module, module_name, package_id, package_title, a.* EXCLUDE (id, package_id)
FROM flow_responses a
JOIN package_classification USING (package_id)
WHERE module_name IS NOT NULL AND NOT is_denied
