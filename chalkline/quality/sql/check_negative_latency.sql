-- Sessions whose reply precedes the message.
-- needs: reply_sessions
SELECT * FROM reply_sessions WHERE latency_seconds < 0
