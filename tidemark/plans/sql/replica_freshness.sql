-- Row counts and latest event time per table in both copies.
WITH p AS (SELECT table_name, count(*) AS n, max(event_time) AS m FROM flow_primary GROUP BY 1),
     r AS (SELECT table_name, count(*) AS n, max(event_time) AS m FROM flow_replica GROUP BY 1)
SELECT coalesce(p.table_name, r.table_name) AS table_name, coalesce(p.n, 0) AS primary_rows,
       coalesce(r.n, 0) AS replica_rows, p.m AS primary_max, r.m AS replica_max, p.m - r.m AS lag_seconds
FROM p FULL JOIN r ON p.table_name = r.table_name
