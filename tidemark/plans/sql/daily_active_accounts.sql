-- Distinct active accounts, payers and revenue per day and channel, exact repeats once.
SELECT day, channel_id,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (WHERE today_pay_amount > 0) AS payers,
       coalesce(sum(today_pay_amount), 0.0) AS revenue
FROM (SELECT DISTINCT * FROM active_player)
GROUP BY day, channel_id
