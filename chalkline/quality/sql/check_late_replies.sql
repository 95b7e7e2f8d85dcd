-- Sessions that were answered after more than 3600 seconds.
-- needs: reply_sessions
SELECT * FROM reply_sessions WHERE latency_seconds > 3600
