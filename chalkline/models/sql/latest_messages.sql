-- The newest raw row of each message.
SELECT * EXCLUDE (raw_time) REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM (SELECT *, "timestamp" AS raw_time FROM messages) m
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY $epoch_time DESC, m.extracted_at DESC, to_phone DESC, from_phone DESC, _vnd DESC,
        text DESC, type DESC, contacts DESC, recipient DESC, raw_time DESC, interactive DESC,
        recipient_type DESC) = 1
