-- The registered learners of each county who reach each stage.
-- needs: dim_learner, enrollment_fact, lesson_completion, contact_module_progress
WITH counts AS (
    SELECT county, [
        count(*),
        count(*) FILTER (contact_id IN (SELECT contact_id FROM enrollment_fact)),
        count(*) FILTER (contact_id IN (SELECT contact_id FROM lesson_completion)),
        count(*) FILTER (contact_id IN (SELECT contact_id FROM lesson_completion WHERE completed)),
        count(*) FILTER (
            contact_id IN (SELECT contact_id FROM contact_module_progress WHERE posttest_completed))
    ] AS reached
    FROM dim_learner
    GROUP BY county
)
SELECT county, stage_no, stage, reached[stage_no] AS learners,
    reached[stage_no] / nullif(reached[stage_no - 1], 0) AS conversion_rate
FROM counts, (VALUES (1, 'registered'), (2, 'enrolled'), (3, 'started_lesson'),
    (4, 'completed_lesson'), (5, 'completed_posttest')) stages(stage_no, stage)
