-- Profile rows as an id and 14 features; time is t_end - t_start.
SELECT uid AS id, gold, pay_gold, diamond, lottery, level, exp, vip, t_end - t_start AS time, factor, last_sign,
       charged, energy, vip_exp, energy_factor
FROM player_profile
