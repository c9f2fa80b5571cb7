-- Hits and time span per visitor session of the distinct usable hits.
WITH raw AS (SELECT kafka_partition, kafka_offset, string_split(value, '|') AS f FROM web_hits WHERE value IS NOT NULL),
h AS (SELECT DISTINCT kafka_partition, kafka_offset, f[14] AS uvid, string_split(f[15], '_')[1] AS ssid,
             CAST(string_split(f[15], '_')[3] AS BIGINT) AS sstime
      FROM raw
      WHERE len(f) >= 16 AND len(string_split(f[15], '_')) = 3
        AND regexp_matches(string_split(f[15], '_')[3], '^[+-]?[0-9]+$'))
SELECT uvid, ssid, count(*) AS hits, min(sstime) AS first_sstime, max(sstime) AS last_sstime,
       max(sstime) - min(sstime) AS duration_ms
FROM h GROUP BY uvid, ssid
