-- Each answer once, in its latest version.
-- needs: answer_tuples
SELECT md5(package_id || '-' || response_row_id) AS id, * EXCLUDE (page_id, extracted_at)
FROM answer_tuples
QUALIFY row_number() OVER (
    PARTITION BY package_id, response_row_id
    ORDER BY extracted_at DESC, response_ts DESC, contact_id DESC, session_id DESC,
        question_key DESC, answer_value DESC) = 1
