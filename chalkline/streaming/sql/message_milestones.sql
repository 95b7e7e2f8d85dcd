-- Each message's delivery state and the first time that it reached each step, over all raw notices.
SELECT id AS message_id,
    max(CASE status WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'read' THEN 3 ELSE 0 END)
        AS status_rank,
    bool_or(coalesce(errors, '') <> '') AS any_error,
    min(event_ts) FILTER (status = 'sent') AS sent_at,
    min(event_ts) FILTER (status = 'delivered') AS delivered_at,
    min(event_ts) FILTER (status = 'read') AS read_at
FROM (SELECT *, $epoch_time AS event_ts FROM (SELECT *, "timestamp" AS raw_time FROM message_statuses))
WHERE id IS NOT NULL
GROUP BY id
