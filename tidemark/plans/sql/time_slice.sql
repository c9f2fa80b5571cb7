-- gold_change_flow rows with event_time in [now - 1800 - 60, now - 1800], now = 1774972800.
SELECT * FROM flow_primary
WHERE table_name = 'gold_change_flow' AND event_time BETWEEN 1774970940 AND 1774971000
