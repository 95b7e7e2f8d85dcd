-- Each user's registered number beside the active one.
-- needs: phone_registry
SELECT u.user_id, previous_number, coalesce(r.phone_number, previous_number) AS phone_number,
    coalesce(r.phone_number, previous_number) IS DISTINCT FROM previous_number AS changed
FROM (
    SELECT id AS user_id,
        nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS previous_number
    FROM programme_users) u
LEFT JOIN (SELECT * FROM phone_registry WHERE is_active) r USING (user_id)
