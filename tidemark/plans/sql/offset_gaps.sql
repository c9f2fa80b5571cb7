-- Rows, offset range, distinct messages, redeliveries and unseen offsets per topic partition.
SELECT tenant, kafka_partition,
       count(*) AS rows, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS messages,
       count(*) - count(DISTINCT kafka_offset) AS repeats,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing
FROM tslog_lines
GROUP BY tenant, kafka_partition
