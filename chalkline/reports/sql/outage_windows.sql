-- The runs of hours with three or more outbound messages, of which half or more failed.
-- needs: message_events, message_status
WITH outbound AS (
    SELECT date_trunc('hour', event_ts) AS hour, user_key, any_error
    FROM message_events
    LEFT JOIN message_status USING (message_id)
    WHERE direction = 'outbound' AND event_ts IS NOT NULL
), down AS (
    SELECT hour FROM outbound
    GROUP BY hour
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (any_error) >= count(*)
), starts AS (
    SELECT hour FROM down WHERE hour - INTERVAL 1 HOUR NOT IN (SELECT hour FROM down)
), runs AS (
    SELECT hour, (SELECT max(s.hour) FROM starts s WHERE s.hour <= down.hour) AS outage_start
    FROM down
)
SELECT outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS outbound_msgs,
    count(*) FILTER (any_error) AS failed_msgs,
    count(DISTINCT user_key) FILTER (any_error AND user_key <> '') AS affected_phones
FROM outbound
JOIN runs USING (hour)
GROUP BY outage_start
