-- The module curves with exclusions on.
-- needs: calendar_days, counted_answers, package_classification
WITH flow_responses AS (SELECT * FROM counted_answers),
    module_responses AS $module_responses,
    lesson_completion AS $lesson_completion,
    learning_days AS $learning_days
SELECT * FROM $module_completion
