-- Each session as answered, late or waiting.
-- needs: reply_sessions
SELECT id, in_ts, out_ts, latency_seconds,
    CASE WHEN latency_seconds <= 3600 THEN 'answered' WHEN out_ts IS NULL THEN 'waiting' ELSE 'late' END
        AS outcome
FROM reply_sessions
