-- The first links, from the numbers that both systems hold.
-- needs: phone_directory, contact_profile
WITH numbers AS (
    SELECT id AS user_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_key,
        count(*) OVER (PARTITION BY phone_key) AS user_count
    FROM programme_users
    WHERE regexp_matches(phone_number, '[0-9]')
)
SELECT user_id, phone_key AS phone_number, contact_id, d.phone_key AS meta_id,
    CASE WHEN user_id IS NULL THEN 'virtual' WHEN contact_id IS NULL THEN 'in_person' ELSE 'both' END
        AS source_channel,
    coalesce(user_count > 1 OR contact_count > 1, false) AS is_shared_device,
    opted_in AS opt_in_status
FROM numbers
FULL JOIN phone_directory d USING (phone_key)
LEFT JOIN contact_profile USING (contact_id)
