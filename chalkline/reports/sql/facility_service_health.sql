-- Message counts, rates and exact reply-time percentiles by county and facility, overall and by month.
-- needs: message_daily_fact, session_latency, dim_learner
SELECT coalesce(nullif(concat_ws(',', if(grouping(month) = 0, 'month', NULL), if(grouping(county) = 0, 'county', NULL),
        if(grouping(facility) = 0, 'facility', NULL)), ''), 'total') AS grouped_by,
    month, county, facility,
    sum(inbound_msgs)::BIGINT AS inbound_msgs, sum(outbound_msgs)::BIGINT AS outbound_msgs,
    sum(sent_msgs)::BIGINT AS sent_msgs, sum(delivered_msgs)::BIGINT AS delivered_msgs,
    sum(failed_msgs)::BIGINT AS failed_msgs,
    sum(delivered_msgs) / nullif(sum(sent_msgs), 0) AS success_rate,
    sum(failed_msgs) / nullif(sum(outbound_msgs), 0) AS downtime_rate,
    count(latency_seconds) AS sessions,
    quantile_cont(latency_seconds, 0.5) AS p50, quantile_cont(latency_seconds, 0.9) AS p90,
    quantile_cont(latency_seconds, 0.95) AS p95, quantile_cont(latency_seconds, 0.99) AS p99
FROM (
    SELECT *, date_trunc('month', day)::DATE AS month
    FROM (FROM message_daily_fact UNION ALL BY NAME FROM session_latency))
LEFT JOIN dim_learner USING (contact_id)
GROUP BY GROUPING SETS ((), (county), (facility), (month, county), (month, facility))
HAVING count(*) > 0
