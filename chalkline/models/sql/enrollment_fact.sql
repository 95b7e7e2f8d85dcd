-- The day of each contact's first answer.
-- needs: flow_responses
SELECT md5(contact_id) AS id, contact_id, min(response_ts)::DATE AS enroll_day
FROM flow_responses
WHERE contact_id IS NOT NULL
GROUP BY contact_id
