-- Completions that stood on 2026-10-01 and have since been revoked or redated.
-- needs: lesson_completion, package_classification
WITH early_pages AS (
    SELECT * FROM flow_results_responses WHERE extracted_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
), published AS (
    WITH flow_results_responses AS (SELECT * FROM early_pages),
        answer_tuples AS $answer_tuples,
        flow_responses AS $flow_responses,
        module_responses AS $module_responses
    SELECT * FROM $lesson_completion
)
SELECT module_name, mini_module, contact_id,
    if(rebuilt.completed, 'redated', 'revoked') AS change,
    published.complete_date AS old_complete_date, rebuilt.complete_date AS new_complete_date
FROM published
LEFT JOIN lesson_completion rebuilt USING (module_name, mini_module, contact_id)
WHERE published.completed AND (
    rebuilt.completed IS NOT TRUE OR rebuilt.complete_date IS DISTINCT FROM published.complete_date)
