-- Ongoing mentees per facility whom no contact links to.
-- needs: mentee_roles, phone_registry, resolve_identity
WITH mentees AS (
    SELECT DISTINCT county, facility, user_id,
        CASE
            WHEN user_id IN (SELECT user_id FROM resolve_identity) THEN 'linked'
            WHEN phone_number IS NULL THEN 'no number'
            WHEN verification_status LIKE 'verified%' THEN 'verified'
            ELSE 'unverified'
        END AS state
    FROM mentee_roles
    LEFT JOIN (SELECT * FROM phone_registry WHERE is_active) USING (user_id)
    WHERE end_date IS NULL
)
SELECT county, facility, count(*) AS mentee_users,
    count(*) FILTER (state = 'no number') AS without_number,
    count(*) FILTER (state = 'unverified') AS unverified_unlinked,
    count(*) FILTER (state = 'verified') AS verified_unlinked,
    count(*) FILTER (state <> 'linked') / count(*) AS unlinked_share
FROM mentees
GROUP BY ALL
