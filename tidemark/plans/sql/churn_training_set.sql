-- Training rows for run date 2026-04-01: activity of 03-02..03-15, label from logins 03-16..03-30.
WITH f AS (
  SELECT account_id AS id, max(vip) AS vip, max(factor) AS factor, count(*) AS nums, avg(online_time) AS atime
  FROM active_player
  WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
    AND register_time < CAST(epoch(TIMESTAMP '2026-03-15 00:00:00') AS BIGINT) - 28800
  GROUP BY account_id),
b AS (
  SELECT DISTINCT account_id FROM login_flow
  WHERE event_time BETWEEN CAST(epoch(TIMESTAMP '2026-03-16 00:00:00') AS BIGINT) - 28800
                       AND CAST(epoch(TIMESTAMP '2026-03-30 00:00:00') AS BIGINT) - 28800)
SELECT f.id, f.vip, f.factor, f.nums, f.atime, CASE WHEN b.account_id IS NULL THEN 1 ELSE 0 END AS la
FROM f LEFT JOIN b ON f.id = b.account_id
