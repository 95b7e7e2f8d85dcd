-- The most recently extracted definition of each flow.
SELECT * REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at)
FROM flow_results_packages p
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY p.extracted_at DESC, type DESC, attributes DESC) = 1
