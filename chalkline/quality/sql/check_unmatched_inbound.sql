-- Learners' messages without a reply.
-- needs: reply_sessions
SELECT id, day, user_key, contact_id, in_ts FROM reply_sessions WHERE out_ts IS NULL
