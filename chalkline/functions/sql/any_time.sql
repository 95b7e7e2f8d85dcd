-- The instant that the text raw_time states as ISO text, as day/month/year or as an epoch.
CASE
    WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(left(raw_time, 19) AS TIMESTAMP)
            + to_milliseconds(rpad(regexp_extract(raw_time, '\.(\d+)', 1), 3, '0')::INT)
            - to_minutes(
                if(contains(raw_time, '+'), 1, -1) * coalesce(
                    60 * try_cast(regexp_extract(raw_time, '[+-](\d\d):(\d\d)$', 1) AS INT)
                    + try_cast(regexp_extract(raw_time, '[+-](\d\d):(\d\d)$', 2) AS INT), 0))
    WHEN regexp_full_match(raw_time, '\d\d?/\d\d?/\d{4}') THEN try_strptime(raw_time, '%d/%m/%Y')
    ELSE $epoch_time
END
