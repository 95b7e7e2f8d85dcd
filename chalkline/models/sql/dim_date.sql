-- Every day from the calendar's start to the latest message sync.
WITH days AS (
    SELECT built, unnest(generate_series(DATE '2026-06-01', built, INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT make_timestamp(epoch_us(max(extracted_at)))::DATE AS built FROM messages)
)
SELECT d AS date_day, year(d)::INT AS year, month(d)::INT AS month_number,
    strftime(d, '%B') AS month_name, strftime(d, '%b %Y') AS month_year,
    date_trunc('month', d)::DATE AS month_start, 'Q' || quarter(d) AS quarter,
    week(d)::INT AS week_number, isodow(d)::INT AS weekday_number,
    strftime(d, '%A') AS weekday_name, isodow(d) > 5 AS is_weekend,
    strftime(d, '%Y%m') AS year_month_sort, strftime(d, '%Y-W%V') AS year_week,
    strftime(d, '%Y%V')::INT AS year_week_sort,
    date_trunc('week', d)::DATE AS week_start, date_trunc('week', d)::DATE + 6 AS week_end,
    year(d) = year(built) AND quarter(d) = quarter(built) AS is_current_quarter,
    year(d) = year(built) AND month(d) = month(built) AS is_current_month
FROM days
