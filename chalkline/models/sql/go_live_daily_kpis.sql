-- The daily KPIs with exclusions on.
-- needs: calendar_days, counted_answers, counted_messages, message_status
WITH flow_responses AS (SELECT * FROM counted_answers),
    message_events AS (SELECT * FROM counted_messages),
    enrollment_fact AS $enrollment_fact,
    message_daily_fact AS $message_daily_fact,
    reply_sessions AS $reply_sessions,
    session_latency AS $session_latency
SELECT * FROM $daily_kpis
