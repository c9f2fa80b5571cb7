-- Keys missing from, extra in, changed in or repeated in the copy.
WITH r AS (SELECT table_name, pid, count(*) AS copies FROM flow_replica GROUP BY 1, 2),
eq AS (SELECT r.table_name, r.pid, count(*) AS n
       FROM flow_replica r JOIN flow_primary p
         ON r.table_name = p.table_name AND r.pid = p.pid
        AND r.event_time IS NOT DISTINCT FROM p.event_time AND r.account_id IS NOT DISTINCT FROM p.account_id
        AND r.amount IS NOT DISTINCT FROM p.amount AND r.detail IS NOT DISTINCT FROM p.detail
       GROUP BY 1, 2),
k AS (SELECT coalesce(p.table_name, r.table_name) AS table_name, coalesce(p.pid, r.pid) AS pid,
             CASE WHEN r.pid IS NULL THEN 'missing'
                  WHEN p.pid IS NULL THEN 'extra'
                  WHEN r.copies > coalesce(eq.n, 0) THEN 'changed'
                  WHEN r.copies > 1 THEN 'repeated' END AS status,
             CAST(coalesce(r.copies, 0) AS INTEGER) AS replica_copies
      FROM (SELECT DISTINCT table_name, pid FROM flow_primary) p
      FULL JOIN r ON p.table_name = r.table_name AND p.pid = r.pid
      LEFT JOIN eq ON eq.table_name = coalesce(p.table_name, r.table_name) AND eq.pid = coalesce(p.pid, r.pid))
SELECT * FROM k WHERE status IS NOT NULL
