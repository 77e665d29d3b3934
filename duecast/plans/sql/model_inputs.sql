-- The derived columns, and the 38 features as a struct of doubles without nulls.
SELECT *,
       struct_pack(
           credit_limit := coalesce(credit_limit, 0), age := coalesce(age, 0)::DOUBLE,
           bill_amt_1 := coalesce(bill_amt_1, 0), bill_amt_2 := coalesce(bill_amt_2, 0),
           bill_amt_3 := coalesce(bill_amt_3, 0), bill_amt_4 := coalesce(bill_amt_4, 0),
           bill_amt_5 := coalesce(bill_amt_5, 0), bill_amt_6 := coalesce(bill_amt_6, 0),
           pay_amt_1 := coalesce(pay_amt_1, 0), pay_amt_2 := coalesce(pay_amt_2, 0),
           pay_amt_3 := coalesce(pay_amt_3, 0), pay_amt_4 := coalesce(pay_amt_4, 0),
           pay_amt_5 := coalesce(pay_amt_5, 0), pay_amt_6 := coalesce(pay_amt_6, 0),
           pay_status_1 := coalesce(pay_status_1, 0)::DOUBLE,
           pay_status_2 := coalesce(pay_status_2, 0)::DOUBLE,
           pay_status_3 := coalesce(pay_status_3, 0)::DOUBLE,
           pay_status_4 := coalesce(pay_status_4, 0)::DOUBLE,
           pay_status_5 := coalesce(pay_status_5, 0)::DOUBLE,
           pay_status_6 := coalesce(pay_status_6, 0)::DOUBLE,
           avg_bill_amount := coalesce(avg_bill_amount, 0),
           avg_payment_amount := coalesce(avg_payment_amount, 0),
           credit_utilization := coalesce(credit_utilization, 0),
           log_credit_limit := coalesce(log_credit_limit, 0),
           payment_ratio := coalesce(payment_ratio, 0),
           pays_full_balance := pays_full_balance::DOUBLE,
           is_young_borrower := is_young_borrower::DOUBLE,
           delay_risk_1 := delay_risk_1::DOUBLE, delay_risk_2 := delay_risk_2::DOUBLE,
           delay_risk_3 := delay_risk_3::DOUBLE, education_risk := education_risk::DOUBLE,
           marital_risk := marital_risk::DOUBLE, utilization_risk := utilization_risk::DOUBLE,
           total_risk_score := total_risk_score::DOUBLE, months_delayed := months_delayed::DOUBLE,
           max_delay_months := coalesce(max_delay_months, 0)::DOUBLE,
           total_bill_amt := total_bill_amt, total_pay_amt := total_pay_amt
       ) AS features
FROM {derived_columns}
