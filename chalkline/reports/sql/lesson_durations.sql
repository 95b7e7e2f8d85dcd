-- The days from starting each lesson to finishing it.
-- needs: lesson_completion
SELECT module_name, mini_module, count(*) AS completions,
    count(*) FILTER (taken = 0) / count(*) AS same_day_share,
    quantile_cont(taken, 0.5) AS p50_days, quantile_cont(taken, 0.9) AS p90_days,
    max(taken)::INT AS max_days
FROM (SELECT *, complete_date - start_date AS taken FROM lesson_completion)
WHERE taken IS NOT NULL
GROUP BY ALL
