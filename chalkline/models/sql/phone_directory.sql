-- One contact per phone.
-- needs: contact_profile
SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key, min(contact_id) AS contact_id,
    count(*) AS contact_count, bool_or(is_excluded) AS is_excluded
FROM contact_profile
WHERE regexp_matches(phone, '[0-9]')
GROUP BY 1
