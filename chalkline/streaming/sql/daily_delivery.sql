-- Volume, success and downtime on each day with messages.
-- needs: message_daily_fact
SELECT day, sum(inbound_msgs)::BIGINT AS inbound_msgs, sum(outbound_msgs)::BIGINT AS outbound_msgs,
    sum(sent_msgs)::BIGINT AS sent_msgs, sum(delivered_msgs)::BIGINT AS delivered_msgs,
    sum(failed_msgs)::BIGINT AS failed_msgs,
    sum(delivered_msgs) / nullif(sum(sent_msgs), 0) AS success_rate,
    sum(failed_msgs) / nullif(sum(outbound_msgs), 0) AS downtime_rate
FROM message_daily_fact
WHERE day IS NOT NULL
GROUP BY day
