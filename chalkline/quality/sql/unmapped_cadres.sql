-- Job spellings without a label, with their numbers of contacts.
-- needs: contact_details
SELECT jobs[1] AS cadre_raw, count(*) AS contacts
FROM contact_details
WHERE len(jobs) > 0 AND jobs[1] NOT IN (SELECT cadre_raw FROM cadre_map WHERE cadre <> '')
GROUP BY ALL
