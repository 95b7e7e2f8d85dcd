-- Who answered each question, who stopped at it, and who lacks nothing else.
-- needs: module_responses
WITH attempts AS (
    SELECT package_id, mini_module, contact_id, list(DISTINCT question_key) AS answered,
        first(question_key ORDER BY response_ts DESC, response_row_id DESC) AS last_question
    FROM module_responses
    WHERE mini_module IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY ALL
), questions AS (
    SELECT *, count(*) OVER (PARTITION BY package_id) AS asked
    FROM (SELECT DISTINCT package_id, unnest(answered) AS question_key FROM attempts)
)
SELECT package_id, question_key, mini_module, count(*) AS package_contacts,
    count(*) FILTER (list_contains(answered, question_key)) AS answered_contacts,
    count(*) FILTER (len(answered) < asked AND last_question = question_key) AS stopped_here,
    count(*) FILTER (len(answered) = asked - 1 AND NOT list_contains(answered, question_key))
        AS only_missing
FROM questions
JOIN attempts USING (package_id)
GROUP BY ALL
