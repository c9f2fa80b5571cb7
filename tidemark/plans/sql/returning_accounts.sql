-- Accounts with a login between the UTC+8 midnights of 2026-03-16 and 2026-03-30, both included.
SELECT DISTINCT account_id FROM login_flow
WHERE event_time BETWEEN CAST(epoch(TIMESTAMP '2026-03-16 00:00:00') AS BIGINT) - 28800
                     AND CAST(epoch(TIMESTAMP '2026-03-30 00:00:00') AS BIGINT) - 28800
