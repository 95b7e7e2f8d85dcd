-- The users and contacts that chains of shared numbers or accounts connect.
-- needs: contact_profile, phone_registry
WITH RECURSIVE identifiers AS (
    SELECT 'user:' || user_id AS member, unnest([phone_number, meta_id]) AS identifier
    FROM phone_registry
    UNION
    SELECT 'contact:' || contact_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    FROM contact_profile
    UNION
    SELECT 'user:' || id, NULL FROM programme_users
), reach(member, other) AS (
    SELECT member, member FROM identifiers
    UNION
    SELECT reach.member, far.member
    FROM reach
    JOIN identifiers near ON near.member = reach.other
    JOIN identifiers far ON far.identifier = near.identifier
)
SELECT member, min(other) AS cluster_id,
    count(*) FILTER (starts_with(other, 'user:')) AS cluster_users,
    count(*) FILTER (starts_with(other, 'contact:')) AS cluster_contacts
FROM reach
GROUP BY member
