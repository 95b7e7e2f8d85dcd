-- The daily KPIs without their rates.
-- needs: daily_kpis
SELECT * EXCLUDE (message_success_rate, downtime_rate) FROM daily_kpis
