-- Each month's failed messages by error code.
-- needs: latest_statuses, message_events
WITH outbound AS (
    SELECT message_id, user_key, date_trunc('month', day)::DATE AS month,
        count(*) OVER (PARTITION BY date_trunc('month', day)) AS monthly
    FROM message_events
    WHERE direction = 'outbound'
), listed AS (
    SELECT id, json_extract(if(json_valid(errors), errors, '[]'), '$[*]') AS entries
    FROM latest_statuses
    WHERE errors <> ''
), codes AS (
    SELECT id, unnest(if(len(entries) = 0, ['{}'::JSON], entries))->>'$.code' AS error_code
    FROM listed
)
SELECT month, error_code, count(DISTINCT id) AS failed_msgs,
    count(DISTINCT nullif(user_key, '')) AS recipients,
    count(DISTINCT id) / min(monthly) AS share_of_outbound
FROM codes
JOIN outbound ON message_id = id
GROUP BY month, error_code
