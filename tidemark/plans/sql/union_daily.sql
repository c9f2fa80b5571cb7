-- Snapshot rows of 2026-03-02 to 2026-03-15, duplicates kept.
SELECT day, account_id, vip, register_time, factor, online_time
FROM active_player WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
