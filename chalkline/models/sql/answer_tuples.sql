-- One typed row per element of every page's responses.
WITH pages AS (
    SELECT page_id, extracted_at, if(json_valid(data), data, '{}')::JSON AS page
    FROM flow_results_responses
), elements AS (
    SELECT page_id, extracted_at, package_id, unnest(responses) AS t
    FROM (
        SELECT page_id, extracted_at, coalesce(page->>'$.id', '') AS package_id,
            json_extract(page, '$.attributes.responses[*]') AS responses
        FROM pages)
)
SELECT page_id, make_timestamp(epoch_us(extracted_at)) AS extracted_at, package_id,
    $any_time AS response_ts,
    coalesce(t->>'$[1]', '') AS response_row_id,
    nullif(regexp_replace(regexp_replace(t->>'$[2]', '\.0*$', ''), '[^0-9]', '', 'g'), '')
        AS contact_id,
    coalesce(t->>'$[3]', '') AS session_id,
    coalesce(t->>'$[4]', '') AS question_key,
    coalesce(t->>'$[5]', '') AS answer_value
FROM (SELECT *, t->>'$[0]' AS raw_time FROM elements)
