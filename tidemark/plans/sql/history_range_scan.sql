-- Stored versions with 1772 <= row_key < 1773.
SELECT * FROM player_history WHERE row_key >= '1772' AND row_key < '1773'
