-- The number of rows of every chat table.
-- needs: chat_tables, table_keys
SELECT table_name, restricted,
    (SELECT count(*) FROM table_keys k WHERE k.table_name = t.table_name) AS row_count
FROM chat_tables t
