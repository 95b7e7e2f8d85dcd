-- The outcome of a gated build: a table is skipped if any of its ancestors has failures.
-- needs: chat_tables, data_test_results
WITH RECURSIVE own AS (
    SELECT table_name, (sum(failures) FILTER (severity = 'error'))::BIGINT AS errors,
        bool_or(outcome = 'warn') AS warned
    FROM data_test_results
    GROUP BY table_name
), ancestry(table_name, ancestor) AS (
    SELECT table_name, unnest(parents) FROM chat_tables
    UNION
    SELECT ancestry.table_name, unnest(parents)
    FROM ancestry
    JOIN chat_tables t ON t.table_name = ancestor
), blocked AS (
    SELECT DISTINCT a.table_name, true AS skipped
    FROM ancestry a
    JOIN own ON own.table_name = ancestor AND errors > 0
)
SELECT table_name,
    CASE WHEN skipped THEN 'skipped' WHEN errors > 0 THEN 'failed' WHEN warned THEN 'warned'
        ELSE 'passed' END AS outcome,
    if(skipped, NULL, errors) AS error_failures
FROM own
LEFT JOIN blocked USING (table_name)
