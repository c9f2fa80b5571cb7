-- Ordered column list of each catalog table, without the surrogate key pid.
SELECT table_schema, table_name,
       coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_name <> 'pid'), []) AS columns,
       CAST(count(*) FILTER (WHERE column_name <> 'pid') AS INTEGER) AS n_columns,
       bool_or(column_name = 'pid') AS has_pid
FROM schema_columns
GROUP BY table_schema, table_name
