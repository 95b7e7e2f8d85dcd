-- What merging each month's syncs does to a table of the newest contact versions.
WITH batched AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(extracted_at)))::DATE AS month
    FROM contacts
), batches AS (
    SELECT month AS batch_month, count(*) AS batch_rows FROM batched GROUP BY month
), stored AS (
    -- A row changes exactly when the version that wins so far came with the batch itself.
    SELECT batch_month, batch_rows, min(month) = batch_month AS is_new,
        max(month) = batch_month AS in_batch,
        first(month ORDER BY updated_at DESC, extracted_at DESC) = batch_month AS won
    FROM batches
    JOIN batched ON month <= batch_month
    GROUP BY batch_month, batch_rows, id
)
SELECT batch_month, batch_rows, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (won AND NOT is_new) AS updated,
    count(*) FILTER (in_batch AND NOT won) AS unchanged, count(*) AS table_rows
FROM stored
GROUP BY ALL
