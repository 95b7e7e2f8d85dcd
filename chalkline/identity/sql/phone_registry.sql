-- Each user's numbers with their validity periods.
-- needs: phone_observations
WITH runs AS (
    SELECT user_id, phone_number, min(captured_at) AS valid_from,
        first(change_reason ORDER BY captured_at) AS change_reason,
        arg_max(meta_id, captured_at) AS meta_id,
        arg_max(source_channel, captured_at) AS source_channel,
        arg_max(verification_status, captured_at) AS verification_status,
        arg_max(is_shared_device, captured_at) AS is_shared_device,
        arg_max(opt_in_status, captured_at) AS opt_in_status
    FROM phone_observations
    GROUP BY user_id, phone_number, run
)
SELECT md5(user_id || '-' || epoch_us(valid_from)) AS phone_registry_id, user_id, meta_id,
    phone_number, valid_to IS NULL AS is_active, valid_from, valid_to, source_channel,
    verification_status, change_reason, md5(user_id || '-' || epoch_us(valid_to)) AS superseded_by,
    is_shared_device, opt_in_status
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to FROM runs)
