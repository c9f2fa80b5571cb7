-- Hourly bucket counts of every table in both copies.
WITH p AS (SELECT table_name, CAST(floor(event_time / 3600) * 3600 AS BIGINT) AS b, count(*) AS n
           FROM flow_primary GROUP BY 1, 2),
     r AS (SELECT table_name, CAST(floor(event_time / 3600) * 3600 AS BIGINT) AS b, count(*) AS n
           FROM flow_replica GROUP BY 1, 2)
SELECT coalesce(p.table_name, r.table_name) AS table_name, coalesce(p.b, r.b) AS bucket_start,
       coalesce(p.n, 0) AS primary_rows, coalesce(r.n, 0) AS replica_rows,
       coalesce(p.n, 0) - coalesce(r.n, 0) AS diff
FROM p FULL JOIN r ON p.table_name = r.table_name AND p.b = r.b
