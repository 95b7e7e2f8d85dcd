-- Exact reply-time percentiles by month and job category.
-- needs: session_latency, dim_learner
SELECT ['month,cadre', 'month', 'cadre', 'total'][grouping(month, cadre) + 1] AS grouped_by,
    month, cadre, count(*) AS sessions,
    quantile_cont(latency_seconds, 0.5) AS p50, quantile_cont(latency_seconds, 0.9) AS p90,
    quantile_cont(latency_seconds, 0.95) AS p95, quantile_cont(latency_seconds, 0.99) AS p99
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM session_latency)
LEFT JOIN dim_learner USING (contact_id)
GROUP BY CUBE (month, cadre)
HAVING count(*) > 0
