-- Each contact's user, by account id first and phone number second.
-- needs: contact_profile, phone_registry
WITH found AS (
    SELECT contact_id,
        (SELECT list(DISTINCT user_id) FROM phone_registry WHERE meta_id = account) AS by_account,
        (SELECT list(DISTINCT user_id) FROM phone_registry WHERE phone_number = account) AS by_phone
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS account FROM contact_profile)
)
SELECT contact_id, if(len(users) = 1, users[1], NULL) AS user_id,
    CASE
        WHEN len(users) = 0 THEN 'unmatched'
        WHEN len(users) > 1 THEN 'ambiguous'
        WHEN by_account IS NULL THEN 'phone'
        ELSE 'meta_id'
    END AS match_kind,
    len(users) AS candidate_users
FROM (SELECT *, coalesce(by_account, by_phone, []) AS users FROM found)
