-- Page, visitor, session and address fields of every hit with a value.
SELECT kafka_partition, kafka_offset, f[1] AS url, f[2] AS urlname, f[14] AS uvid,
       string_split(f[15], '_')[1] AS ssid, string_split(f[15], '_')[2] AS sscount,
       string_split(f[15], '_')[3] AS sstime, f[16] AS cip
FROM (SELECT *, string_split(value, '|') AS f FROM web_hits WHERE value IS NOT NULL)
