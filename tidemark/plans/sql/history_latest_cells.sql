-- The latest version of each history cell.
SELECT row_key, family, qualifier, arg_max(value, written_at) AS value, max(written_at) AS written_at
FROM player_history GROUP BY row_key, family, qualifier
