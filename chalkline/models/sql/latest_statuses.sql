-- The newest copy of each status notice.
SELECT * EXCLUDE (raw_time) REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM (SELECT *, "timestamp" AS raw_time FROM message_statuses) s
QUALIFY row_number() OVER (
    PARTITION BY row_hash
    ORDER BY $epoch_time DESC, s.extracted_at DESC, id DESC, status DESC, errors DESC,
        raw_time DESC, recipient_id DESC, pricing DESC, conversation DESC) = 1
