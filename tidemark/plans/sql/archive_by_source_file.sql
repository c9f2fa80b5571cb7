-- Archived lines and payload characters per tenant, table, day and source file.
SELECT tenant, split_part(value, '|', 1) AS table_name, report_day, source_file,
       count(*) AS lines,
       CAST(sum(length(substr(value, strpos(value, '|') + 1))) AS BIGINT) AS payload_chars
FROM tslog_lines
WHERE value IS NOT NULL AND NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|')
GROUP BY ALL
