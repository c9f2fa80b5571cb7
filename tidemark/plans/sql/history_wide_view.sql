-- One map of day to latest value per row key.
SELECT row_key, map_from_entries(list((qualifier, value))) AS cells, CAST(count(*) AS INTEGER) AS days
FROM (SELECT row_key, qualifier, arg_max(value, written_at) AS value FROM player_history GROUP BY row_key, qualifier)
GROUP BY row_key
