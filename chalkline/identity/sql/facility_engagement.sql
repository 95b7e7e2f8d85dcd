-- Engaged users per facility, per county and in total.
-- needs: channel_journeys, resolve_identity, mentee_roles
WITH work AS (
    SELECT user_id, bool_or(journey <> 'in_person_only') AS in_chat,
        bool_or(journey <> 'virtual_only') AS in_person, bool_or(certified) AS certified
    FROM channel_journeys
    GROUP BY user_id
)
SELECT CASE grouping(county, facility) WHEN 0 THEN 'facility' WHEN 1 THEN 'county' ELSE 'total' END
        AS geo_level,
    county, facility,
    count(DISTINCT user_id) AS mentee_users,
    count(DISTINCT user_id) FILTER (contact_id IS NOT NULL) AS linked_users,
    count(DISTINCT user_id) FILTER (in_chat) AS virtual_users,
    count(DISTINCT user_id) FILTER (in_person) AS in_person_users,
    count(DISTINCT user_id) FILTER (in_chat AND in_person) AS hybrid_users,
    count(DISTINCT user_id) FILTER (certified) AS certified_users
FROM mentee_roles
LEFT JOIN work USING (user_id)
LEFT JOIN resolve_identity USING (user_id)
GROUP BY ROLLUP (county, facility)
