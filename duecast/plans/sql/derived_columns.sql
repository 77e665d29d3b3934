-- Any table with the account fields, and what the daily silver and gold layers derive from them.
SELECT *,
       CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS gender,
       CASE education WHEN 1 THEN 'graduate_school' WHEN 2 THEN 'university'
                      WHEN 3 THEN 'high_school' ELSE 'other' END AS education_level,
       CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' ELSE 'other' END AS marital_status,
       len(list_filter(statuses, lambda status: status > 0))::INT AS months_delayed,
       list_max(statuses) AS max_delay_months,
       coalesce(list_sum(bills), 0) AS total_bill_amt,
       coalesce(list_sum(payments), 0) AS total_pay_amt,
       list_avg(bills) AS avg_bill_amount,
       list_avg(payments) AS avg_payment_amount,
       CASE WHEN credit_limit > 0 THEN bill_amt_1 / credit_limit ELSE 0 END AS credit_utilization,
       CASE WHEN credit_limit > -1 THEN ln(credit_limit + 1) END AS log_credit_limit,
       CASE WHEN bill_amt_1 > 0 THEN pay_amt_1 / bill_amt_1 ELSE 1 END AS payment_ratio,
       coalesce(pay_amt_1 >= bill_amt_1, false)::INT AS pays_full_balance,
       CASE WHEN age < 25 THEN 'young' WHEN age < 35 THEN 'young_adult'
            WHEN age < 50 THEN 'middle_aged' WHEN age < 65 THEN 'senior'
            ELSE 'elderly' END AS age_group,
       coalesce(age < 30, false)::INT AS is_young_borrower,
       CASE WHEN credit_limit < 50000 THEN 'low' WHEN credit_limit < 150000 THEN 'medium'
            WHEN credit_limit < 300000 THEN 'high' ELSE 'very_high' END AS credit_bucket,
       least(greatest(coalesce(pay_status_1, 3), 0), 3)::INT AS delay_risk_1,
       least(greatest(coalesce(pay_status_2, 3), 0), 3)::INT AS delay_risk_2,
       least(greatest(coalesce(pay_status_3, 3), 0), 3)::INT AS delay_risk_3,
       IF(education IN (1, 2, 3), education - 1, 3)::INT AS education_risk,
       IF(marriage IN (1, 2), marriage - 1, 2)::INT AS marital_risk,
       CASE WHEN credit_utilization < 0.3 THEN 0 WHEN credit_utilization < 0.5 THEN 1
            WHEN credit_utilization < 0.8 THEN 2 ELSE 3 END AS utilization_risk,
       delay_risk_1 + delay_risk_2 + delay_risk_3
           + education_risk + marital_risk + utilization_risk AS total_risk_score
FROM (SELECT *,
             list_value(*COLUMNS('^pay_status_')) AS statuses,
             list_value(*COLUMNS('^bill_amt_')) AS bills,
             list_value(*COLUMNS('^pay_amt_')) AS payments
      FROM $source)
