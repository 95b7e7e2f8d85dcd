-- One clean profile per contact.
-- needs: contact_details
SELECT contact_id, uuid,
    coalesce(d->>'whatsapp_id', '') AS phone,
    coalesce(d->>'whatsapp_profile_name', '') AS profile_name,
    coalesce(d->>'name', '') AS given_name,
    CASE WHEN m.cadre <> '' THEN m.cadre WHEN len(jobs) > 0 THEN 'Other Cadre not listed' END AS cadre,
    if(first_county NOT IN ('', 'COUNTY NOT LISTED'),
        first_county, nullif(upper(trim(d->>'county', ' ')), '')) AS county,
    trim(coalesce(d->>'facility', ''), ' ') AS facility_raw,
    coalesce(d->>'learning_path', '') AS learning_path,
    coalesce(d->>'completion_status', '') AS completion_status,
    $any_time AS enrollment_at,
    coalesce(d->>'opted_in', '') = 'true' AS opted_in,
    coalesce(d->>'is_blocked', '') = 'true' AS is_blocked,
    list_contains(jobs, 'SYSTEM TESTER')
        OR contact_id IN (SELECT contact_id FROM excluded_contacts) AS is_excluded
FROM contact_details
LEFT JOIN cadre_map m ON m.cadre_raw = jobs[1]
