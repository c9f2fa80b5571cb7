-- Tables that carry pid, with their other columns ordered.
SELECT table_schema, table_name,
       coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_name <> 'pid'), []) AS columns
FROM schema_columns
GROUP BY table_schema, table_name
HAVING bool_or(column_name = 'pid')
