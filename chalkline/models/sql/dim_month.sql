-- The months of the day calendar.
-- needs: dim_date
SELECT DISTINCT month_start AS date_month, month_year, year_month_sort FROM dim_date
