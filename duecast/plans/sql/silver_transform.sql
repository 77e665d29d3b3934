SELECT id, credit_limit, age, gender, education_level, marital_status,
       COLUMNS('(status|amt)_[1-6]'),
       months_delayed, max_delay_months, total_bill_amt, total_pay_amt, default_payment
FROM {derived_columns}
