-- The newest raw row of each contact.
SELECT * REPLACE (
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    make_timestamp(epoch_us(inserted_at)) AS inserted_at,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM contacts c
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY c.updated_at DESC, c.extracted_at DESC, uuid DESC, details DESC, number_id DESC,
        c.inserted_at DESC) = 1
