-- Per column: rows, NULLs, blanks, distinct values and rows of the most frequent value.
WITH c AS (SELECT 'listen_events' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM listen_events) ON COLUMNS(*) INTO NAME column_name VALUE v)
           UNION ALL
           SELECT 'song_catalog', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM song_catalog) ON COLUMNS(*) INTO NAME column_name VALUE v)),
n AS (SELECT table_name, column_name, v, count(*) AS n FROM c GROUP BY ALL),
t AS (SELECT 'listen_events' AS table_name, count(*) AS row_count FROM listen_events UNION ALL SELECT 'song_catalog', count(*) FROM song_catalog),
d AS (SELECT table_name, column_name FROM duckdb_columns() WHERE table_name IN ('listen_events', 'song_catalog'))
SELECT d.table_name, d.column_name, any_value(t.row_count) AS row_count, CAST(any_value(t.row_count) - coalesce(sum(n), 0) AS BIGINT) AS nulls,
       CAST(coalesce(sum(n) FILTER (regexp_full_match(v, '\s*')), 0) AS BIGINT) AS blanks, count(v) AS distinct_values, coalesce(max(n), 0) AS top_value_rows
FROM d JOIN t USING (table_name) LEFT JOIN n ON n.table_name = d.table_name AND n.column_name = d.column_name GROUP BY ALL
