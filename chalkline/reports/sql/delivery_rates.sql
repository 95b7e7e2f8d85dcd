-- Success and downtime for every mix of month, job category and county.
-- needs: message_daily_fact, dim_learner
SELECT coalesce(nullif(concat_ws(',', if(grouping(month) = 0, 'month', NULL),
        if(grouping(cadre) = 0, 'cadre', NULL), if(grouping(county) = 0, 'county', NULL)), ''),
        'total') AS grouped_by,
    month, cadre, county,
    sum(outbound_msgs)::BIGINT AS outbound_msgs, sum(sent_msgs)::BIGINT AS sent_msgs,
    sum(delivered_msgs)::BIGINT AS delivered_msgs, sum(failed_msgs)::BIGINT AS failed_msgs,
    sum(delivered_msgs) / nullif(sum(sent_msgs), 0) AS success_rate,
    sum(failed_msgs) / nullif(sum(outbound_msgs), 0) AS downtime_rate
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM message_daily_fact)
LEFT JOIN dim_learner USING (contact_id)
GROUP BY CUBE (month, cadre, county)
HAVING count(*) > 0
