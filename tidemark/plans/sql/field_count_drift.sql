-- Strict lines of known tables by field count against the catalog's column count.
WITH cat AS (
  SELECT table_schema AS tenant, table_name, CAST(count(*) FILTER (WHERE column_name <> 'pid') AS INTEGER) AS columns
  FROM schema_columns GROUP BY 1, 2),
l AS (
  SELECT tenant, split_part(value, '|', 1) AS table_name,
         len(string_split(regexp_replace(value, '\|+$', ''), '|')) - 1 AS n
  FROM tslog_lines
  WHERE NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|'))
SELECT l.tenant, l.table_name, cat.columns, count(*) AS lines,
       count(*) FILTER (WHERE n < cat.columns) AS short,
       count(*) FILTER (WHERE n = cat.columns) AS exact,
       count(*) FILTER (WHERE n > cat.columns) AS long
FROM l JOIN cat USING (tenant, table_name)
GROUP BY l.tenant, l.table_name, cat.columns
