-- The calendar days from the first to the last start of any lesson.
-- needs: calendar_days, lesson_completion
SELECT day
FROM calendar_days
WHERE day >= (SELECT min(start_date) FROM lesson_completion)
    AND day <= (SELECT max(start_date) FROM lesson_completion)
