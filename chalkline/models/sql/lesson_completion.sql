-- Each contact's state in every lesson that they have begun.
-- needs: module_responses
WITH attempts AS (
    SELECT module_name, mini_module, package_id, contact_id,
        list(DISTINCT question_key) AS answered,
        min(response_ts) AS first_ts, max(response_ts) AS last_ts
    FROM module_responses
    WHERE mini_module IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY ALL
), asked AS (
    SELECT package_id, list_distinct(flatten(list(answered))) AS questions FROM attempts GROUP BY 1
)
SELECT md5(concat_ws('-', module_name, mini_module, contact_id)) AS id,
    module_name, mini_module, contact_id,
    min(first_ts)::DATE AS start_date,
    bool_or(list_has_all(answered, questions)) AS completed,
    (min(last_ts) FILTER (list_has_all(answered, questions)))::DATE AS complete_date
FROM attempts
JOIN asked USING (package_id)
GROUP BY module_name, mini_module, contact_id
