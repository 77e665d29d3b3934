SELECT 'Credit Utilization' AS factor,
       CASE WHEN credit_utilization < 0.2 THEN '1. Very Low (<20%)'
            WHEN credit_utilization < 0.4 THEN '2. Low (20-40%)'
            WHEN credit_utilization < 0.6 THEN '3. Medium (40-60%)'
            WHEN credit_utilization < 0.8 THEN '4. High (60-80%)'
            ELSE '5. Very High (>80%)' END AS utilization_band,
       count(*) AS customers,
       round(1000 * sum(default_payment) / count(*)) / 10 AS default_rate_pct
FROM {warehouse_gold}
GROUP BY ALL
