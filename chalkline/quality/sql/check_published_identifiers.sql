-- Published free text that holds the learner's own phone or name.
-- needs: dim_learner, contact_profile
WITH published AS (
    SELECT learner_key, unnest(['county', 'facility', 'learning_path']) AS column_name,
        unnest([l.county, l.facility, l.learning_path]) AS shown,
        regexp_replace(phone, '[^0-9]', '', 'g') AS own_phone, trim(given_name, ' ') AS own_name
    FROM dim_learner l
    JOIN contact_profile USING (contact_id)
)
SELECT learner_key, column_name, 'phone' AS finding
FROM published
WHERE length(own_phone) >= 7 AND contains(regexp_replace(shown, '[^0-9]', '', 'g'), own_phone)
UNION ALL
SELECT learner_key, column_name, 'name'
FROM published
WHERE length(own_name) >= 4 AND contains(lower(shown), lower(own_name))
