-- The replies that came within 3600 seconds.
-- needs: reply_sessions
SELECT id, day, contact_id, latency_seconds
FROM reply_sessions
WHERE latency_seconds BETWEEN 0 AND 3600
