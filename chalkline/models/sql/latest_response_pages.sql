-- The most recently extracted copy of each page of answers.
SELECT * REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM flow_results_responses p
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY p.extracted_at DESC, data DESC, links DESC) = 1
