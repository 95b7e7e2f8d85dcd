-- Each module's starters and finishers on every day.
-- needs: learning_days, lesson_completion
WITH standings AS (
    SELECT day, module_name, contact_id, total_lessons,
        count(*) FILTER (complete_date <= day) AS done,
        bool_or(complete_date <= day AND regexp_matches(mini_module, '(?is)post.test')) AS passed
    FROM learning_days, (
        SELECT *, count(DISTINCT mini_module) OVER (PARTITION BY module_name) AS total_lessons
        FROM lesson_completion)
    GROUP BY ALL
    HAVING min(start_date) <= day
), counts AS (
    SELECT day, module_name, total_lessons, count(*) AS starters, sum(done)::BIGINT AS lessons,
        count(*) FILTER (passed) AS passers, count(*) FILTER (done = total_lessons) AS finishers
    FROM standings
    GROUP BY ALL
)
SELECT md5(module_name || '-' || day) AS id, day, module_name,
    starters AS cumulative_started,
    passers AS posttest_completed,
    round_even(passers / starters * 1000, 0) / 1000 AS posttest_completion_rate,
    finishers AS cumulative_completed,
    round_even(finishers / starters * 1000, 0) / 1000 AS completion_rate,
    round_even(lessons / (starters * total_lessons) * 1000, 0) / 1000 AS module_progress,
    round_even(lessons / starters * 100, 0) / 100 AS avg_lessons_completed,
    total_lessons
FROM counts
