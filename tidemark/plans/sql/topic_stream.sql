-- Every topic row of the four tenants, producer key dropped.
SELECT tenant, kafka_partition, kafka_offset, kafka_ts, value FROM tslog_lines
WHERE tenant IN ('zqgf', 'zqqd', 'lmgf', 'lmqd')
