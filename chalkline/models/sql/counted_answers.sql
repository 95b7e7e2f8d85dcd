-- The answers that remain when exclusions are on.
-- needs: flow_responses, contact_profile
SELECT *
FROM flow_responses
ANTI JOIN (SELECT contact_id FROM contact_profile WHERE is_excluded) USING (contact_id)
WHERE contact_id IS NOT NULL
