-- The instant that the text raw_time states as an epoch in seconds or milliseconds.
CASE
    WHEN NOT regexp_full_match(raw_time, '[0-9]+(\.[0-9]+)?') THEN NULL
    WHEN try_cast(raw_time AS DECIMAL(32, 15)) <= 100000000000
        THEN epoch_ms(floor(try_cast(raw_time AS DECIMAL(32, 15)) * 1000)::BIGINT)
    WHEN try_cast(raw_time AS DECIMAL(32, 15)) < 253402300800000
        THEN epoch_ms(floor(try_cast(raw_time AS DECIMAL(32, 15)))::BIGINT)
END
