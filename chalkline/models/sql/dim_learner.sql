-- The de-identified learner dimension.
-- needs: contact_profile
SELECT md5(contact_id) AS learner_key, contact_id, cadre, county, facility_raw AS facility,
    learning_path, date_trunc('month', enrollment_at)::DATE AS enrolled_month, is_excluded
FROM contact_profile
