-- One row per user and learner role.
SELECT user_id, entry.mentee_id, entry.county, entry.facility, entry.start_date AS began_on, entry.end_date
FROM (SELECT id AS user_id, unnest(mentees) AS entry FROM programme_users)
WHERE entry IS NOT NULL
