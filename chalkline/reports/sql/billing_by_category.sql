-- Priced and billable messages per month and price category.
-- needs: latest_statuses
WITH priced AS (
    SELECT $epoch_time AS event_ts, if(json_valid(pricing), pricing, '{}') AS price
    FROM (SELECT *, "timestamp" AS raw_time FROM latest_statuses)
    WHERE id IS NOT NULL AND pricing <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_ts, pricing) = 1
)
SELECT date_trunc('month', event_ts)::DATE AS month, nullif(price->>'category', '') AS category,
    count(*) AS priced_msgs, count(*) FILTER ((price->>'billable') = 'true') AS billable_msgs
FROM priced
GROUP BY ALL
