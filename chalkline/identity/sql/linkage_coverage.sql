-- Contacts and users by the outcome of linking.
-- needs: resolve_identity, phone_registry
SELECT population, outcome, count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY population) AS share
FROM (
    SELECT 'contact' AS population, match_kind AS outcome FROM resolve_identity
    UNION ALL
    SELECT 'user', if(id IN (SELECT user_id FROM phone_registry),
        CASE count(contact_id) WHEN 0 THEN 'unlinked' WHEN 1 THEN 'linked' ELSE 'double_counted' END,
        'no_number')
    FROM programme_users
    LEFT JOIN resolve_identity ON user_id = id
    GROUP BY id
)
GROUP BY population, outcome
