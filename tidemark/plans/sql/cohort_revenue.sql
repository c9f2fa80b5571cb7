-- Per registration day and age: cohort, active, payers and revenue so far, exact repeats once.
WITH rows AS (SELECT DISTINCT * FROM active_player),
born AS (
  SELECT account_id, DATE '1970-01-01' + CAST(floor((min(register_time) + 28800) / 86400.0) AS INTEGER) AS reg_day
  FROM rows GROUP BY account_id),
grid AS (
  SELECT reg_day, count(*) AS cohort, unnest(range(0, DATE '2026-03-31' - reg_day + 1)) AS age
  FROM born WHERE reg_day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' GROUP BY reg_day),
lived AS (SELECT b.reg_day, r.day - b.reg_day AS at, r.* FROM rows r JOIN born b USING (account_id) WHERE r.day >= b.reg_day)
SELECT g.reg_day, g.age, g.cohort,
       count(DISTINCT account_id) FILTER (l.at = g.age) AS active,
       count(DISTINCT account_id) FILTER (today_pay_amount > 0) AS payers,
       coalesce(sum(today_pay_amount), 0.0) AS revenue,
       coalesce(sum(today_pay_amount), 0.0) / g.cohort AS per_account
FROM grid g LEFT JOIN lived l ON l.reg_day = g.reg_day AND l.at <= g.age
GROUP BY g.reg_day, g.age, g.cohort
