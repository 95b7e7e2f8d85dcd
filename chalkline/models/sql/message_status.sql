-- Each message's furthest delivery step and error flag.
-- needs: latest_statuses
SELECT md5(s.id) AS id, s.id AS message_id,
    max(CASE status WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'read' THEN 3 ELSE 0 END)
        AS status_rank,
    bool_or(coalesce(errors, '') <> '') AS any_error
FROM latest_statuses s
WHERE s.id IS NOT NULL
GROUP BY s.id
