SELECT id, credit_limit, age, gender, education_level, marital_status,
       COLUMNS('(status|amt)_[1-6]'),
       months_delayed, max_delay_months, total_bill_amt, total_pay_amt, default_payment,
       avg_bill_amount, avg_payment_amount, credit_utilization, log_credit_limit, payment_ratio,
       pays_full_balance, age_group, is_young_borrower, credit_bucket, COLUMNS('_risk')
FROM {derived_columns}
