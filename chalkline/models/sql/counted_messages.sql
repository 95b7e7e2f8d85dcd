-- The messages that remain when exclusions are on.
-- needs: message_events, phone_directory
SELECT *
FROM message_events
ANTI JOIN (SELECT phone_key FROM phone_directory WHERE is_excluded) ON phone_key = user_key
