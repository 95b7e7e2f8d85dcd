-- The exact numbers of learners active in the last 1, 7 and 28 days and ever.
-- needs: calendar_days, flow_responses
SELECT day,
    count(DISTINCT contact_id) FILTER (seen = day) AS active_1d,
    count(DISTINCT contact_id) FILTER (seen > day - 7) AS active_7d,
    count(DISTINCT contact_id) FILTER (seen > day - 28) AS active_28d,
    count(DISTINCT contact_id) AS active_ever
FROM calendar_days
LEFT JOIN (SELECT DISTINCT contact_id, response_ts::DATE AS seen FROM flow_responses) ON seen <= day
GROUP BY day
