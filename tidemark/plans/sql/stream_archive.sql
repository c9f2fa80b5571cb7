-- The lake once the stream has drained: every strict line's payload under its tenant, table and day.
SELECT tenant, split_part(value, '|', 1) AS table_name, report_day, substr(value, strpos(value, '|') + 1) AS payload
FROM tslog_lines
WHERE NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|')
