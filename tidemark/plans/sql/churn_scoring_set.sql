-- Scoring rows for run date 2026-04-01: activity of 03-18..03-31, registered before 03-18.
SELECT account_id AS id, max(vip) AS vip, max(factor) AS factor, count(*) AS nums, avg(online_time) AS atime
FROM active_player
WHERE day BETWEEN DATE '2026-03-18' AND DATE '2026-03-31'
  AND register_time < CAST(epoch(TIMESTAMP '2026-03-18 00:00:00') AS BIGINT) - 28800
GROUP BY account_id
