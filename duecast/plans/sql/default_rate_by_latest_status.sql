SELECT 'Recent Payment Delay' AS factor, pay_status_1, count(*) AS customers,
       round(1000 * sum(default_payment) / count(*)) / 10 AS default_rate_pct
FROM {warehouse_gold}
GROUP BY ALL
