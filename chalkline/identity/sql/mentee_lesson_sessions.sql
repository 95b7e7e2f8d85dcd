-- Each finished lesson with its mentee, and the score of its first finished package that has a key.
-- needs: lesson_completion, module_responses, resolve_identity, mentee_roles
WITH firsts AS (
    SELECT module_name, mini_module, contact_id, package_id, question_key, max(response_ts) AS last_ts,
        upper(trim(first(answer_value ORDER BY response_ts NULLS LAST, response_row_id), ' ')) AS answer
    FROM module_responses
    WHERE mini_module IS NOT NULL AND contact_id IS NOT NULL AND package_id IN (SELECT package_id FROM answer_key)
    GROUP BY ALL
), marked AS (
    SELECT *, answer <> '' AND EXISTS (
        FROM answer_key k
        WHERE k.package_id = f.package_id AND k.question_key = f.question_key
            AND upper(trim(k.correct_answer, ' ')) = f.answer) AS is_right
    FROM firsts f
), finished AS (
    SELECT module_name, mini_module, contact_id, package_id, max(last_ts) AS last_ts,
        100 * count_if(is_right)::DOUBLE
            / (SELECT count(DISTINCT question_key) FROM answer_key k WHERE k.package_id = m.package_id) AS score
    FROM marked m
    GROUP BY module_name, mini_module, contact_id, package_id
    HAVING count(*) = (SELECT count(DISTINCT question_key) FROM firsts f WHERE f.package_id = m.package_id)
), placed AS (
    SELECT id, contact_id, module_name, mini_module, complete_date, user_id,
        first(mentee_id ORDER BY
            coalesce(complete_date BETWEEN coalesce(began_on, '-infinity') AND coalesce(end_date, 'infinity'),
                false) DESC,
            began_on DESC NULLS LAST, mentee_id DESC) AS mentee_id
    FROM lesson_completion
    LEFT JOIN resolve_identity USING (contact_id)
    LEFT JOIN (FROM mentee_roles WHERE mentee_id IS NOT NULL) r USING (user_id)
    WHERE completed
    GROUP BY ALL
)
SELECT *, CASE WHEN user_id IS NULL THEN 'unlinked' WHEN mentee_id IS NULL THEN 'no_mentee' ELSE 'loaded' END AS outcome,
    (SELECT first(score ORDER BY last_ts NULLS LAST, package_id) FROM finished f
        WHERE f.module_name = p.module_name AND f.mini_module = p.mini_module
            AND f.contact_id = p.contact_id) AS post_test_score
FROM placed p
