-- Profile feature rows without a missing value.
SELECT * FROM (
  SELECT uid AS id, gold, pay_gold, diamond, lottery, level, exp, vip, t_end - t_start AS time, factor, last_sign,
         charged, energy, vip_exp, energy_factor
  FROM player_profile)
WHERE id IS NOT NULL AND gold IS NOT NULL AND pay_gold IS NOT NULL AND diamond IS NOT NULL AND lottery IS NOT NULL
  AND level IS NOT NULL AND exp IS NOT NULL AND vip IS NOT NULL AND time IS NOT NULL AND factor IS NOT NULL
  AND last_sign IS NOT NULL AND charged IS NOT NULL AND energy IS NOT NULL AND vip_exp IS NOT NULL
  AND energy_factor IS NOT NULL
