-- The observations that the phone registry keeps, numbered by their run of one number.
WITH noted AS (
    SELECT * REPLACE (
        nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS phone_number,
        nullif(regexp_replace(meta_id, '[^0-9]', '', 'g'), '') AS meta_id,
        make_timestamp(epoch_us(captured_at)) AS captured_at,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM (
        SELECT * FROM phone_captures WHERE user_id IN (SELECT id FROM programme_users)
        UNION ALL BY NAME
        SELECT id AS user_id, phone_number, created_at AS captured_at, 'in_person' AS source_channel,
            'programme_users' AS record_source, created_at AS received_at
        FROM programme_users)
), kept AS (
    SELECT * FROM noted
    WHERE phone_number IS NOT NULL AND captured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, captured_at ORDER BY capture_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at)
    - row_number() OVER (PARTITION BY user_id, phone_number ORDER BY captured_at) AS run
FROM kept
