-- Strict lines cut at the first pipe.
SELECT tenant, report_day, kafka_partition, kafka_offset,
       split_part(value, '|', 1) AS table_name,
       substr(value, strpos(value, '|') + 1) AS payload
FROM tslog_lines
WHERE NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|')
