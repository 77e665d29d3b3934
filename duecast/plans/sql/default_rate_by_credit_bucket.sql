SELECT credit_bucket, count(*) AS customer_count, round(avg(credit_limit)) AS avg_credit,
       round(1000 * sum(default_payment) / count(*)) / 10 AS default_rate_pct
FROM {warehouse_gold}
GROUP BY ALL
