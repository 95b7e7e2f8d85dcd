-- The days of the default reporting calendar.
SELECT unnest(generate_series(DATE '2026-06-01', DATE '2027-01-05', INTERVAL 1 DAY))::DATE AS day
