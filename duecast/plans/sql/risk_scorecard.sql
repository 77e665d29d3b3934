WITH gold AS {warehouse_gold}
SELECT id, credit_limit, age, gender, education, marital_status, credit_utilization, months_delayed,
       max_delay_months, total_risk_score, default_payment, weighted_risk_score,
       CASE WHEN weighted_risk_score >= 50 THEN 'HIGH RISK'
            WHEN weighted_risk_score >= 25 THEN 'MEDIUM RISK' ELSE 'LOW RISK' END AS risk_category,
       (weighted_risk_score >= 40)::INT AS predicted_default
FROM {scorecard_points: gold}
