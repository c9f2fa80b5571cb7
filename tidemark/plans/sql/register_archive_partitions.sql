-- One registered partition per archived tenant, table and day.
SELECT DISTINCT tenant, split_part(value, '|', 1) AS table_name, report_day,
       tenant || '/' || split_part(value, '|', 1) || '/report_time=' || strftime(report_day, '%Y-%m-%d') AS location
FROM tslog_lines
WHERE value IS NOT NULL AND NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|')
