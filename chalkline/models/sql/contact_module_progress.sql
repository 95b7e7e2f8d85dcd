-- Each contact's lessons and post-test state per module.
-- needs: lesson_completion
SELECT md5(module_name || '-' || contact_id) AS id, module_name, contact_id,
    count(*) AS lessons_started,
    count(*) FILTER (completed) AS lessons_completed,
    bool_or(completed AND regexp_matches(mini_module, '(?is)post.test')) AS posttest_completed
FROM lesson_completion
GROUP BY module_name, contact_id
