-- Each raw line judged by the strict, loose and has-pipe rules.
SELECT tenant, kafka_partition, kafka_offset,
       coalesce(NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^([a-z]+_)+[a-z]+\|'), false) AS strict,
       coalesce(NOT regexp_matches(value, '[\r\n]') AND regexp_matches(value, '^[A-Za-z0-9_]+\|'), false) AS loose,
       coalesce(contains(value, '|'), false) AS has_pipe
FROM tslog_lines
