-- The label and order of every lesson that has learning data.
-- needs: lesson_completion, dim_module
SELECT module_name, mini_module,
    coalesce(lesson_title, regexp_replace(mini_module, '^[a-z]+_', '')) AS lesson_label,
    coalesce(m.lesson_order, 999) AS lesson_order,
    d.module_order * 100 + coalesce(m.lesson_order, 999) AS lesson_sort
FROM (SELECT DISTINCT module_name, mini_module FROM lesson_completion)
JOIN dim_module d USING (module_name)
LEFT JOIN mini_module_map m USING (module_name, mini_module)
