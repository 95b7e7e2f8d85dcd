-- The modules that have learning data, with their rank.
-- needs: lesson_completion
SELECT module_name, coalesce(min(module_order), 9) AS module_order
FROM (SELECT DISTINCT module_name FROM lesson_completion)
LEFT JOIN mini_module_map USING (module_name)
GROUP BY module_name
