-- Row counts of the default slice in both copies.
SELECT table_name, lo, hi, primary_rows, replica_rows, primary_rows - replica_rows AS diff
FROM (SELECT 'gold_change_flow' AS table_name, CAST(1774970940 AS BIGINT) AS lo, CAST(1774971000 AS BIGINT) AS hi,
             (SELECT count(*) FROM flow_primary WHERE table_name = 'gold_change_flow'
                AND event_time BETWEEN 1774970940 AND 1774971000) AS primary_rows,
             (SELECT count(*) FROM flow_replica WHERE table_name = 'gold_change_flow'
                AND event_time BETWEEN 1774970940 AND 1774971000) AS replica_rows)
