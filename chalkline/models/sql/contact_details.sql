-- Each contact's newest details as valid JSON, with the job spellings that they hold.
-- needs: latest_contacts
WITH newest AS (
    SELECT try_cast(split_part(id, '.', 1) AS UBIGINT)::VARCHAR AS contact_id, uuid,
        if(json_valid(details), details, '{}') AS d
    FROM latest_contacts
    WHERE regexp_full_match(id, '[0-9]+(\.0*)?')
    QUALIFY row_number() OVER (
        PARTITION BY contact_id
        ORDER BY updated_at DESC, extracted_at DESC, uuid DESC, details DESC) = 1
)
SELECT *, d->>'enrollment_date' AS raw_time,
    list_filter(
        list_transform([d->>'provider_cadre', d->>'cadre', d->>'cadre_1'],
            lambda job: regexp_replace(upper(trim(job, ' ')), '[_-]+', ' ', 'g')),
        lambda job: job <> '') AS jobs,
    upper(trim(d->>'county_name', ' ')) AS first_county
FROM newest
WHERE contact_id IS NOT NULL
