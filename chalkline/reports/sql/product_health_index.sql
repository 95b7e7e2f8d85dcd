-- The health score of every day, week and month under the default targets.
-- needs: message_daily_fact, reply_sessions
WITH facts AS (
    SELECT * FROM message_daily_fact WHERE outbound_msgs > 0
    UNION ALL BY NAME
    SELECT day, CASE WHEN latency_seconds <= 30 THEN 1 WHEN latency_seconds <= 120 THEN 0.5 ELSE 0 END
        ::DOUBLE AS credit
    FROM reply_sessions
), parts AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start,
        coalesce(sum(outbound_msgs), 0)::BIGINT AS outbound_msgs, count(credit) AS sessions,
        sum(delivered_msgs) / nullif(sum(sent_msgs), 0) AS success_rate,
        sum(failed_msgs) / sum(outbound_msgs) AS downtime_rate,
        avg(credit) AS responsiveness
    FROM facts, (VALUES ('day'), ('week'), ('month')) grains(grain)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    round_even(100 * (coalesce(success_rate, 0) * 0.4 + coalesce(1 - downtime_rate, 0) * 0.3
            + coalesce(responsiveness, 0) * 0.3)
        / (if(success_rate IS NULL, 0, 4e-1) + if(downtime_rate IS NULL, 0, 3e-1)
            + if(responsiveness IS NULL, 0, 3e-1)) * 10, 0) / 10 AS health_score,
    CASE WHEN outbound_msgs + sessions < 20 THEN 'quiet' WHEN health_score >= 85 THEN 'healthy'
        WHEN health_score >= 70 THEN 'degraded' ELSE 'critical' END AS health_band
FROM parts
