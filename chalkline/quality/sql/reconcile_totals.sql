-- Outbound messages per month beside the messages that the provider priced.
-- needs: message_events, latest_statuses
WITH sides AS (
    SELECT true AS ours, event_ts FROM message_events WHERE direction = 'outbound'
    UNION ALL
    SELECT false, min($epoch_time)
    FROM (SELECT *, "timestamp" AS raw_time FROM latest_statuses)
    WHERE id IS NOT NULL AND pricing <> ''
    GROUP BY id
)
SELECT *, outbound_msgs - control_msgs AS difference, outbound_msgs = control_msgs AS reconciled
FROM (
    SELECT date_trunc('month', event_ts)::DATE AS month, count(*) FILTER (ours) AS outbound_msgs,
        count(*) FILTER (NOT ours) AS control_msgs
    FROM sides
    GROUP BY ALL
)
