SELECT CASE WHEN total_risk_score <= 4 THEN '1. Low Risk (0-4)'
            WHEN total_risk_score <= 8 THEN '2. Medium Risk (5-8)'
            ELSE '3. High Risk (9+)' END AS risk_category,
       count(*) AS customer_count, sum(default_payment)::BIGINT AS defaults,
       round(1000 * sum(default_payment) / count(*)) / 10 AS default_rate_pct
FROM {warehouse_gold}
GROUP BY ALL
