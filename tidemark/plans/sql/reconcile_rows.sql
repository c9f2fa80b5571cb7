-- The first ten slice rows of each copy by pid and the other fields, paired by position.
WITH p AS (SELECT *, row_number() OVER (ORDER BY pid NULLS FIRST, event_time NULLS FIRST, account_id NULLS FIRST,
                                                 amount NULLS FIRST, detail NULLS FIRST) AS position
           FROM flow_primary WHERE table_name = 'gold_change_flow' AND event_time BETWEEN 1774970940 AND 1774971000),
     r AS (SELECT *, row_number() OVER (ORDER BY pid NULLS FIRST, event_time NULLS FIRST, account_id NULLS FIRST,
                                                 amount NULLS FIRST, detail NULLS FIRST) AS position
           FROM flow_replica WHERE table_name = 'gold_change_flow' AND event_time BETWEEN 1774970940 AND 1774971000)
SELECT CAST(p.position AS INTEGER) AS position, p.pid AS p_pid, p.event_time AS p_event_time,
       p.account_id AS p_account_id, p.amount AS p_amount, p.detail AS p_detail,
       r.pid AS r_pid, r.event_time AS r_event_time, r.account_id AS r_account_id, r.amount AS r_amount,
       r.detail AS r_detail
FROM p JOIN r ON p.position = r.position
WHERE p.position <= 10
