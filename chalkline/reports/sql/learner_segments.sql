-- Every contact who has answered, under their job category, county and facility.
-- needs: enrollment_fact, dim_learner
SELECT contact_id, is_excluded,
    unnest(['cadre', 'county', 'facility']) AS segment_type,
    unnest([cadre, county, facility]) AS segment_value
FROM enrollment_fact
LEFT JOIN dim_learner USING (contact_id)
