-- Registration-day cohorts of March 2026 and their logins 1, 3, 7 and 14 local days later.
WITH reg AS (
  SELECT account_id, DATE '1970-01-01' + CAST(floor((min(register_time) + 28800) / 86400) AS INTEGER) AS reg_day
  FROM active_player GROUP BY account_id),
c AS (SELECT * FROM reg WHERE reg_day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'),
l AS (SELECT DISTINCT account_id, DATE '1970-01-01' + CAST(floor((event_time + 28800) / 86400) AS INTEGER) AS d
      FROM login_flow),
k AS (
  SELECT c.account_id, c.reg_day,
         max(CASE WHEN l.d = c.reg_day + 1 THEN 1 ELSE 0 END) AS a1,
         max(CASE WHEN l.d = c.reg_day + 3 THEN 1 ELSE 0 END) AS a3,
         max(CASE WHEN l.d = c.reg_day + 7 THEN 1 ELSE 0 END) AS a7,
         max(CASE WHEN l.d = c.reg_day + 14 THEN 1 ELSE 0 END) AS a14
  FROM c LEFT JOIN l ON l.account_id = c.account_id
  GROUP BY c.account_id, c.reg_day)
SELECT reg_day, count(*) AS cohort, CAST(sum(a1) AS BIGINT) AS d1, CAST(sum(a3) AS BIGINT) AS d3,
       CAST(sum(a7) AS BIGINT) AS d7, CAST(sum(a14) AS BIGINT) AS d14
FROM k GROUP BY reg_day
