-- New and already known keys in each feed's daily load.
WITH loads AS (
    SELECT feed, k, make_timestamp(epoch_us(extracted_at))::DATE AS sync_day,
        make_timestamp(epoch_us(min(extracted_at) OVER (PARTITION BY feed, k)))::DATE AS first_day
    FROM (
        SELECT 'contacts' AS feed, id AS k, extracted_at FROM contacts
        UNION ALL SELECT 'messages', id, extracted_at FROM messages
        UNION ALL SELECT 'message_statuses', row_hash, extracted_at FROM message_statuses
        UNION ALL SELECT 'flow_results_packages', id, extracted_at FROM flow_results_packages
        UNION ALL SELECT 'flow_results_responses', page_id, extracted_at FROM flow_results_responses
    )
    WHERE k IS NOT NULL
), days AS (
    SELECT feed, sync_day, count(*) AS raw_rows,
        count(DISTINCT k) FILTER (first_day = sync_day) AS new_keys,
        count(DISTINCT k) FILTER (first_day < sync_day) AS repulled_keys
    FROM loads
    GROUP BY ALL
)
SELECT *, known_keys > 0 AND repulled_keys >= known_keys / 2 AS is_full_repull
FROM (
    SELECT *,
        (SELECT count(DISTINCT k) FROM loads l WHERE l.feed = d.feed AND l.sync_day < d.sync_day)
            AS known_keys
    FROM days d
)
