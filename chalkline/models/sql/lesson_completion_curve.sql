-- Every lesson's cumulative starts and completions on every day.
-- needs: learning_days, lesson_completion, lesson_labels
SELECT md5(concat_ws('-', module_name, mini_module, day)) AS id, *,
    coalesce(round_even(cumulative_completed / nullif(cumulative_started, 0) * 1000, 0) / 1000, 0)
        AS completion_rate
FROM (
    SELECT day, module_name, mini_module, lesson_label, lesson_order, lesson_sort,
        count(*) FILTER (start_date <= day) AS cumulative_started,
        count(*) FILTER (complete_date <= day) AS cumulative_completed
    FROM learning_days, lesson_completion
    JOIN lesson_labels USING (module_name, mini_module)
    GROUP BY ALL
)
