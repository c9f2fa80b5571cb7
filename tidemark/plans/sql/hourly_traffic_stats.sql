-- Page views and first-seen flags summed per clock hour.
WITH flags AS (
WITH raw AS (SELECT kafka_partition, kafka_offset, string_split(value, '|') AS f FROM web_hits WHERE value IS NOT NULL),
h AS (SELECT DISTINCT kafka_partition, kafka_offset, f[14] AS uvid, string_split(f[15], '_')[1] AS ssid,
             CAST(string_split(f[15], '_')[3] AS BIGINT) AS sstime, f[16] AS cip
      FROM raw
      WHERE len(f) >= 16 AND len(string_split(f[15], '_')) = 3
        AND regexp_matches(string_split(f[15], '_')[3], '^[+-]?[0-9]+$')),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor((floor(sstime / 1000) + 28800) / 86400) AS INTEGER) AS day FROM h)
SELECT kafka_partition, kafka_offset, uvid, ssid, sstime, cip, day, 1 AS pv,
       CASE WHEN row_number() OVER (PARTITION BY uvid, day ORDER BY sstime, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS uv,
       CASE WHEN row_number() OVER (PARTITION BY ssid, day ORDER BY sstime, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS vv,
       CASE WHEN row_number() OVER (PARTITION BY cip ORDER BY sstime, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS newip,
       CASE WHEN row_number() OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS newcust
FROM d
)
SELECT CAST(floor(sstime / 3600000) * 3600 AS BIGINT) AS hour_start, CAST(sum(pv) AS BIGINT) AS pv,
       CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(vv) AS BIGINT) AS vv, CAST(sum(newip) AS BIGINT) AS newip,
       CAST(sum(newcust) AS BIGINT) AS newcust
FROM flags GROUP BY 1
