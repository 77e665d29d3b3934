SELECT months_delayed, count(id) AS customer_count,
       round(avg(1000 * default_payment)) / 10 AS default_rate_pct
FROM {gold_features}
GROUP BY ALL
