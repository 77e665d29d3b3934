SELECT gender, education, marital_status,
       round(avg(10 * age)) / 10 AS avg_age, round(avg(credit_limit)) AS avg_credit_limit,
       round(avg(credit_utilization::DECIMAL(38, 4) * 100)) / 100 AS avg_utilization,
       round(avg(10 * months_delayed)) / 10 AS avg_months_delayed, count(*) AS customer_count
FROM {risk_scorecard}
WHERE risk_category = 'HIGH RISK'
GROUP BY ALL
ORDER BY customer_count DESC, gender, education, marital_status
LIMIT 10
