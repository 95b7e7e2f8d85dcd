-- Keys that occur more than once in the raw feeds and the unnested answers.
-- needs: answer_tuples
SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'contacts' AS table_name, id AS key_value FROM contacts
    UNION ALL SELECT 'messages', id FROM messages
    UNION ALL SELECT 'message_statuses', row_hash FROM message_statuses
    UNION ALL SELECT 'flow_results_packages', id FROM flow_results_packages
    UNION ALL SELECT 'flow_results_responses', page_id FROM flow_results_responses
    UNION ALL SELECT 'answer_tuples', package_id || '-' || response_row_id FROM answer_tuples
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
